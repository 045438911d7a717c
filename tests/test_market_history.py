"""Market history on small made-up logs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from helpers import frame, listing

from estatelens.functions.ordering import latest_in_group
from estatelens.operators import customer_changes, market_history
from estatelens.plans import jobs


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def price(log_id, listing_id, old, new, at):
    return {"log_id": log_id, "listing_id": listing_id, "old_price": D(old), "new_price": D(new), "changed_at": day(at)}


def change(log_id, listing_id, action, at, field=None, old=None):
    return {"log_id": log_id, "listing_id": listing_id, "action": action, "field": field, "old_value": old,
            "actor": "tester", "changed_at": day(at)}


def test_listings_as_of_takes_the_earliest_later_value(spark):
    listings = frame(spark, "listings", [listing(1, 300), listing(2, 50, active=False), listing(3, 70)])
    log = frame(spark, "listing_log", [
        change(1, 1, "UPDATE", 5, "price", "100"), change(2, 1, "UPDATE", 12, "price", "200.5"),
        change(3, 1, "UPDATE", 15, "price", "250"), change(4, 1, "UPDATE", 12, "net_m2", "many"),
        change(5, 1, "UPDATE", 13, "city", None), change(6, 2, "DELETE", 11), change(7, 3, "CREATE", 11),
        change(8, 1, "UPDATE", 14, "gross_m2", "99999999999")])
    rows = {r.listing_id: r for r in market_history.listings_as_of(listings, log, "2024-01-11 00:00:00").collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].price, rows[1].net_m2, rows[1].city, rows[1].gross_m2) == (D("200.50"), None, None, None)
    assert rows[2].active
    same = market_history.listings_as_of(listings, log, "2030-01-01 00:00:00")
    assert sorted(same.collect()) == sorted(listings.collect())


def test_price_drops_compare_with_the_price_at_the_save(spark):
    listings = frame(spark, "listings", [listing(1, 80), listing(2, 90)])
    log = frame(spark, "price_log", [price(1, 1, "100", "120", 10), price(2, 1, "120", "80", 20), price(3, 2, "90", "90", 9)])
    saves = frame(spark, "saved_listings", [
        {"customer_id": c, "listing_id": 1, "saved_at": day(at)} for c, at in ((1, 5), (2, 10), (3, 20))
    ] + [{"customer_id": 1, "listing_id": 2, "saved_at": day(30)}])
    found = market_history.saved_price_drops(saves, listings, log).select("customer_id", "saved_price", "drop_pct")
    assert sorted(map(tuple, found.collect())) == [(1, D("100.00"), 20.0), (2, D("120.00"), 33.33)]


def test_latest_in_group_reaches_across_partitions(spark):
    rows = [(k, i, i if i % 50 == 0 else None) for k in (1, 2) for i in range(1000)] + [(3, 0, None)]
    df = spark.createDataFrame(rows, "k int, at int, v int").repartition(5)
    found = latest_in_group(df, "k", ["at"], "v", "latest").collect()
    assert len(found) == len(rows)
    assert all(r.latest == (None if r.k == 3 else r["at"] // 50 * 50) for r in found)


def test_time_on_market_pairs_neighbouring_rows(spark):
    listings = frame(spark, "listings", [listing(1, 1), listing(2, 1), listing(3, 1, district=None)])
    log = frame(spark, "listing_log", [
        change(1, 1, "CREATE", 0), change(2, 1, "CREATE", 2), change(3, 1, "DELETE", 5), change(4, 1, "DELETE", 9),
        change(5, 2, "CREATE", 0), change(6, 2, "UPDATE", 3, "city"), change(7, 2, "DELETE", 10),
        change(8, 3, "CREATE", 0), change(9, 3, "DELETE", 1), change(10, 77, "CREATE", 0), change(11, 77, "DELETE", 1)])
    found = {r.district: tuple(r)[1:] for r in market_history.time_on_market(log, listings).collect()}
    assert found == {"Ardere": (2, 6.5, 6.5), None: (1, 1.0, 1.0)}


def test_merged_accounts_hand_over_their_rows(spark):
    people = [(1, " Ada@x.org"), (2, "ada@X.org "), (3, " "), (4, "")]
    customers = frame(spark, "customers", [{
        "customer_id": i, "customer_name": "n", "email": e, "password_hash": "h", "role": "customer", "registered_at": day(0)}
        for i, e in people])
    saves = frame(spark, "saved_listings", [
        {"customer_id": c, "listing_id": 7, "saved_at": day(at)} for c, at in ((1, 5), (2, 3), (3, 1))])
    none = [frame(spark, t, []) for t in ("questions", "notifications")]
    merged, tables = customer_changes.merge_customers(customers, saves, *none)
    assert [tuple(r) for r in merged.collect()] == [(2, 1, "ada@x.org", 1, 0, 0)]
    assert sorted(map(tuple, tables["saved_listings"].collect())) == [(1, 7, day(3)), (3, 7, day(1))]
    assert sorted(r.customer_id for r in tables["customers"].collect()) == [1, 3, 4]
    again, _ = customer_changes.merge_customers(tables["customers"], tables["saved_listings"], *none)
    assert again.count() == 0


def test_report_views_can_be_queried_by_name(spark, sf01):
    counts = {r.view_name: r["rows"] for r in jobs.report_views(spark, sf01).collect()}
    assert set(counts) == set(jobs.REPORT_VIEWS)
    assert counts["agent_summary"] == jobs.agent_summary(spark, sf01).count()
    assert spark.sql("SELECT max(district_rank) FROM listing_ranking_full").first()[0] >= 1
