"""Results worked out by hand for a small invented market of seven listings."""

from __future__ import annotations

import pytest
from helpers import frame, listing

from estatelens.operators import analytics, search

# listing_id, agent_id, price, district, gross_m2, net_m2, rooms, has a terrace
ROWS = [
    (11, 7, 120000, "North", 150, 120, "3+1", True),
    (12, 7, 90000, "North", 100, 80, "2+1", False),
    (13, 8, 90000, "North", 95, 75, "1+1", True),
    (14, 8, 60500, "North", 70, 55, "1+1", True),
    (15, 9, 200000, "South", 210, 180, "4+1", False),
    (16, 9, 75000, "South", 85, 70, "2+1", True),
    (17, 8, 45000, "West", 50, 40, "1+1", False),
]


@pytest.fixture(scope="module")
def tables(spark):
    listings = frame(spark, "listings", [
        listing(i, p, agent_id=a, district=d, gross_m2=g, net_m2=n, rooms=r) for i, a, p, d, g, n, r, _ in ROWS])
    agents = frame(spark, "agents", [
        {"agent_id": i, "agent_name": name, "job_title": "Agent", "phone": None}
        for i, name in ((7, "Mira"), (8, "Tolga"), (9, "Suna"))])
    features = frame(spark, "features", [{"feature_id": 5, "category_id": 1, "feature_name": "Terrace"}])
    pairs = frame(spark, "listing_features", [{"listing_id": i, "feature_id": 5} for i, *_, t in ROWS if t])
    return listings, agents, features, pairs


def ids(df):
    return [r["listing_id"] for r in df.orderBy("position").collect()]


def test_sort_modes(tables):
    listings, agents, _, _ = tables
    assert ids(search.list_listings(listings, agents, "price_desc", None)) == [15, 11, 12, 13, 16, 14, 17]
    assert ids(search.list_listings(listings, agents, "price_asc", 3)) == [17, 14, 16]
    assert ids(search.list_listings(listings, agents, "area_desc", 3)) == [15, 11, 12]
    assert ids(search.list_listings(listings, agents, "id_asc", 2)) == [11, 12]
    for mode, limit in (("cheapest", 2), ("price_desc", 0)):
        with pytest.raises(ValueError):
            search.list_listings(listings, agents, mode, limit)


def test_search(tables):
    listings, agents, features, pairs = tables
    found = search.search_listings(listings, agents, pairs, features, 90000, ["North"], "Terrace", 20)
    assert ids(found) == [13, 14]
    assert ids(search.search_listings(listings, agents, pairs, features, 100000, ["North"], None, 20)) == [12, 13, 14]
    with pytest.raises(ValueError):
        search.search_listings(listings, agents, pairs, features, -1, None, None, 20)
    for districts, feature in ((["North", " "], None), (None, "\t")):
        with pytest.raises(ValueError):
            search.search_listings(listings, agents, pairs, features, None, districts, feature, 20)


def test_rankings_and_shares(tables):
    listings, agents, _, _ = tables
    rows = analytics.listing_ranking(listings, 10).orderBy("position").collect()
    assert [r["district_rank"] for r in rows] == [1, 1, 2, 2, 2, 4, 1]
    got = {r["agent_id"]: r for r in analytics.agent_summary(agents, listings).collect()}
    assert [(got[i]["listing_count"], int(got[i]["total_price"]), got[i]["avg_price"]) for i in (7, 8, 9)] == [
        (2, 210000, 105000.0), (3, 195500, 65166.67), (2, 275000, 137500.0)]
    assert {r["agent_id"]: r["rank_by_total"] for r in analytics.agent_ranking(agents, listings).collect()} == {9: 1, 7: 2, 8: 3}
    share = {r["agent_name"]: round(r["share_pct"], 2) for r in analytics.portfolio_vs_leader(agents, listings).collect()}
    assert share == {"Suna": 100.0, "Mira": 76.36, "Tolga": 71.09}


def test_leader_has_exactly_100_percent(spark):
    # A total that double arithmetic would put above 100 percent.
    listings = frame(spark, "listings", [listing(1, "45839172215.27", agent_id=1)])
    agents = frame(spark, "agents", [{"agent_id": 1, "agent_name": "Mira", "job_title": None, "phone": None}])
    assert analytics.portfolio_vs_leader(agents, listings).first()["share_pct"] == 100.0


def test_district_prices_and_rooms(tables):
    listings, agents, _, _ = tables
    got = {r["district"]: r for r in analytics.district_prices(listings).collect()}
    assert (got["North"]["listing_count"], got["North"]["avg_price"], int(got["North"]["price_range"])) == (4, 90125.0, 59500)
    assert (got["North"]["avg_net_unit_price"], got["South"]["avg_net_unit_price"]) == (1106.25, 1091.0)
    exact = {r["district"]: r["avg_net_unit_price"] for r in analytics.district_prices(listings, exact=True).collect()}
    assert exact["South"] == 1091.27
    rooms = {r["district"]: (r["rooms_1_1"], r["rooms_2_1"], r["rooms_other"], r["rooms_all"])
             for r in analytics.room_pivot(listings).collect()}
    assert rooms == {"North": (2, 1, 1, 4), "South": (0, 1, 1, 2), "West": (1, 0, 0, 1)}
    head = analytics.headline_counts(listings, agents).first()
    assert (head["listings"], head["agent_names"], head["districts"]) == (7, 3, 3)


def test_price_text_grouping(spark):
    prices = spark.createDataFrame([("7654321.50",), ("42",)], "p string").selectExpr("CAST(p AS DECIMAL(18,2)) AS p")
    assert [r[0] for r in prices.select(search.price_text(prices["p"])).collect()] == ["7,654,322", "42"]
    assert [r[0] for r in prices.select(search.price_text(prices["p"], "tr")).collect()] == ["7.654.322", "42"]
