"""Market analytics: agent portfolios, district prices, ranks and the room pivot.

Listings are aggregated by key before they meet a dimension, so a hot agent or
district is reduced by map-side partial aggregation instead of being shuffled
row by row. Averages are exact decimal sums divided by counts, then rounded
half up, so they do not depend on how rows are partitioned. Ranks over a whole
table never use a window without a partition key (see `functions.ordering`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.expressions import mean_half_up, unit_price
from estatelens.functions.ordering import global_position, rank_from_position
from estatelens.operators.search import active_listings, top_k, with_agent
from estatelens.sources.schemas import MONEY, MONEY_SUM

def zero_money():
    return F.lit(0).cast(MONEY)


def listing_totals_by_agent(listings: DataFrame) -> DataFrame:
    """Count, total, min and max price of active listings per agent id."""
    return active_listings(listings).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.sum("price").alias("total_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def agent_portfolios(agents: DataFrame, listings: DataFrame,
                     include_inactive: bool = False) -> DataFrame:
    """Count and total price of active listings per agent name (namesakes merge).

    Idle agents get 0 and a null total. With `include_inactive`, retired
    listings count too.
    """
    source = listings.withColumn("active", F.lit(True)) if include_inactive else listings
    return portfolios_from_totals(agents, listing_totals_by_agent(source))


def portfolios_from_totals(agents: DataFrame, per_agent: DataFrame) -> DataFrame:
    """`agent_portfolios` from the totals of `listing_totals_by_agent`."""
    return (
        agents.select("agent_id", "agent_name")
        .join(per_agent, "agent_id", "left")
        .groupBy("agent_name")
        .agg(
            F.coalesce(F.sum("listing_count"), F.lit(0)).cast("bigint").alias("listing_count"),
            F.sum("total_price").cast(MONEY_SUM).alias("total_price"),
        )
        .orderBy(F.col("total_price").desc())
    )


AGENT_PORTFOLIOS_SQL = """
SELECT a.agent_name, CAST(count(l.listing_id) AS BIGINT) AS listing_count,
       CAST(sum(l.price) AS DECIMAL(28,2)) AS total_price
FROM agents a LEFT JOIN listings l ON l.agent_id = a.agent_id AND l.active
GROUP BY a.agent_name
"""


def agent_summary(agents: DataFrame, listings: DataFrame) -> DataFrame:
    """Per agent id: count, total, average, min and max of active prices; zeros when idle."""
    return summary_from_totals(agents, listing_totals_by_agent(listings))


def summary_from_totals(agents: DataFrame, per_agent: DataFrame) -> DataFrame:
    """`agent_summary` from the totals of `listing_totals_by_agent`."""
    joined = agents.select("agent_id", "agent_name", "job_title").join(per_agent, "agent_id", "left")
    count = F.coalesce(F.col("listing_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "agent_id", "agent_name", "job_title",
        count.alias("listing_count"),
        F.coalesce(F.col("total_price"), zero_money()).cast(MONEY_SUM).alias("total_price"),
        F.coalesce(mean_half_up("total_price", count), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("min_price"), zero_money()).alias("min_price"),
        F.coalesce(F.col("max_price"), zero_money()).alias("max_price"),
    )


# Half-up rounding of total / count to cents, in integer arithmetic.
_AVG_CENTS = "((2 * CAST(sum({p}) * 100 AS HUGEINT) + count({p})) // (2 * count({p}))) / 100.0"

AGENT_SUMMARY_SQL = f"""
SELECT a.agent_id, a.agent_name, a.job_title,
       CAST(count(l.listing_id) AS BIGINT) AS listing_count,
       CAST(coalesce(sum(l.price), 0) AS DECIMAL(28,2)) AS total_price,
       CAST(coalesce({_AVG_CENTS.format(p='l.price')}, 0) AS DOUBLE) AS avg_price,
       coalesce(min(l.price), 0) AS min_price, coalesce(max(l.price), 0) AS max_price
FROM agents a LEFT JOIN listings l ON l.agent_id = a.agent_id AND l.active
GROUP BY a.agent_id, a.agent_name, a.job_title
"""


def portfolio_threshold(agents: DataFrame, listings: DataFrame, min_count: int = 100,
                        min_total=10000000) -> DataFrame:
    """Agent summaries whose count or total reaches a threshold (both inclusive)."""
    return agent_summary(agents, listings).where(
        (F.col("listing_count") >= min_count)
        | (F.col("total_price") >= F.lit(min_total).cast(MONEY_SUM))
    )


PORTFOLIO_THRESHOLD_SQL = f"""
SELECT * FROM ({AGENT_SUMMARY_SQL}) WHERE listing_count >= 100 OR total_price >= 10000000
"""


def district_prices(listings: DataFrame, exact: bool = False) -> DataFrame:
    """Per district of active listings: count, average, min, max, range, mean net unit price."""
    unit = unit_price("price", "net_m2", exact)
    stats = active_listings(listings).groupBy("district").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.sum("price").alias("_total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(unit).alias("_unit_total"),
        F.count(unit).alias("_unit_count"),
    )
    return district_figures(stats)


def district_figures(stats: DataFrame) -> DataFrame:
    """The district report from each district's counts, sums, minimum and maximum."""
    return stats.select(
        "district", "listing_count",
        mean_half_up("_total", "listing_count").alias("avg_price"),
        "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).cast(MONEY).alias("price_range"),
        mean_half_up("_unit_total", "_unit_count").alias("avg_net_unit_price"),
    )


_NET_UNIT = (
    "CASE WHEN net_m2 > 0 THEN CASE WHEN price = floor(price) "
    "THEN CAST(trunc(CAST(price AS HUGEINT) / net_m2) AS DECIMAL(38,13)) "
    "ELSE CAST(price AS DECIMAL(38,13)) / net_m2 END END"
)

DISTRICT_PRICES_SQL = f"""
SELECT district, CAST(count(*) AS BIGINT) AS listing_count,
       CAST({_AVG_CENTS.format(p='price')} AS DOUBLE) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(max(price) - min(price) AS DECIMAL(18,2)) AS price_range,
       CAST(round(sum({_NET_UNIT}) / count({_NET_UNIT}), 2) AS DOUBLE) AS avg_net_unit_price
FROM listings WHERE active GROUP BY district
"""


def room_pivot(listings: DataFrame) -> DataFrame:
    """Per district: active listings with rooms '1+1', '2+1', anything else, and all."""
    return (
        active_listings(listings)
        .groupBy("district")
        .agg(
            F.count_if(F.col("rooms") == "1+1").alias("rooms_1_1"),
            F.count_if(F.col("rooms") == "2+1").alias("rooms_2_1"),
            F.count(F.lit(1)).alias("rooms_all"),
        )
        .select(
            "district", "rooms_1_1", "rooms_2_1",
            (F.col("rooms_all") - F.col("rooms_1_1") - F.col("rooms_2_1")).alias("rooms_other"),
            "rooms_all",
        )
    )


ROOM_PIVOT_SQL = """
SELECT district,
       CAST(count(*) FILTER (WHERE rooms = '1+1') AS BIGINT) AS rooms_1_1,
       CAST(count(*) FILTER (WHERE rooms = '2+1') AS BIGINT) AS rooms_2_1,
       CAST(count(*) FILTER (WHERE rooms IS NULL OR rooms NOT IN ('1+1', '2+1')) AS BIGINT) AS rooms_other,
       CAST(count(*) AS BIGINT) AS rooms_all
FROM listings WHERE active GROUP BY district
"""


def distinct_with_null(c: str):
    """Distinct values of a column, counting null as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def headline_counts(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Active listings with a known agent, distinct agent names and districts among them."""
    found = with_agent(active_listings(listings), agents, "agent_name")
    return found.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("agent_name").alias("agent_names"),
        F.coalesce(distinct_with_null("district"), F.lit(0)).cast("bigint").alias("districts"),
    )


HEADLINE_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS listings,
       CAST(count(DISTINCT a.agent_name) AS BIGINT) AS agent_names,
       CAST(count(DISTINCT l.district) + max(CASE WHEN l.district IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS districts
FROM listings l JOIN agents a ON a.agent_id = l.agent_id WHERE l.active
"""


def approx_headline_counts(listings: DataFrame, agents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """headline_counts with the two distinct counts estimated by HyperLogLog++."""
    found = with_agent(active_listings(listings), agents, "agent_name")
    has_null = F.max(F.when(F.col("district").isNull(), 1).otherwise(0))
    return found.agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("agent_name", rsd).cast("double").alias("agent_names_est"),
        (F.approx_count_distinct("district", rsd) + F.coalesce(has_null, F.lit(0)))
        .cast("double").alias("districts_est"),
    )


def listing_ranking(listings: DataFrame, k: int = 100) -> DataFrame:
    """The k dearest active listings, with district rank and overall position.

    Every listing dearer than one in the top k is itself in the top k, so
    ranks computed inside the page equal ranks over all active listings.
    """
    page = top_k(
        active_listings(listings).select("listing_id", "title", "price", "district"),
        [F.col("price").desc(), F.col("listing_id").asc()], k,
    )
    # The page holds at most k rows.
    in_district = Window.partitionBy("district").orderBy(F.col("price").desc())
    return page.select(
        "position", "listing_id", "title", "price", "district",
        F.rank().over(in_district).cast("int").alias("district_rank"),
    )


LISTING_RANKING_SQL = """
WITH page AS (
  SELECT listing_id, title, price, district FROM listings WHERE active
  ORDER BY price DESC, listing_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY price DESC, listing_id) AS INTEGER) AS position,
       listing_id, title, price, district,
       CAST(rank() OVER (PARTITION BY district ORDER BY price DESC) AS INTEGER) AS district_rank
FROM page
"""


def district_rank(df: DataFrame, name: str = "district_rank") -> DataFrame:
    """1 + the number of rows in the same district with a strictly higher price.

    District, price and id alone are numbered over the whole table. A price's first number less its
    district's first is the rank, so a district with a large share of the rows fills many tasks.
    """
    numbered = global_position(
        df.select("district", "price", "listing_id"),
        [F.col("district").asc(), F.col("price").desc(), F.col("listing_id").asc()], "_at",
    )
    prices = numbered.groupBy(F.col("district").alias("_d"), F.col("price").alias("_p")).agg(F.min("_at").alias("_at"))
    districts = prices.groupBy(F.col("_d").alias("_of")).agg(F.min("_at").alias("_first"))
    ranks = prices.join(districts, F.col("_d").eqNullSafe(F.col("_of"))).select(
        "_d", "_p", (F.col("_at") - F.col("_first") + 1).cast("int").alias(name))
    cond = [df["district"].eqNullSafe(ranks["_d"]), df["price"].eqNullSafe(ranks["_p"])]
    return df.join(ranks, cond, "inner").drop("_d", "_p")


def listing_ranking_full(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """District rank and overall position for every active listing with an agent."""
    found = with_agent(active_listings(listings), agents, "agent_name").select(
        "listing_id", "title", "price", "district", "neighborhood", "property_type", "agent_name"
    )
    ranked = district_rank(found)
    return global_position(
        ranked, [F.col("price").desc(), F.col("listing_id").asc()], "overall_position"
    ).select(
        "listing_id", "title", "price", "district", "neighborhood", "property_type",
        "agent_name", "district_rank", "overall_position",
    )


LISTING_RANKING_FULL_SQL = """
SELECT l.listing_id, l.title, l.price, l.district, l.neighborhood, l.property_type, a.agent_name,
       CAST(rank() OVER (PARTITION BY l.district ORDER BY l.price DESC) AS INTEGER) AS district_rank,
       CAST(row_number() OVER (ORDER BY l.price DESC, l.listing_id) AS BIGINT) AS overall_position
FROM listings l JOIN agents a ON a.agent_id = l.agent_id WHERE l.active
"""


def agent_ranking(agents: DataFrame, listings: DataFrame) -> DataFrame:
    """Agents ranked by total price and by count; ties share a rank and leave gaps."""
    return ranking_from_summary(agent_summary(agents, listings))


def ranking_from_summary(summary: DataFrame) -> DataFrame:
    """`agent_ranking` from the rows of `agent_summary`."""
    summary = summary.select(
        "agent_id", "agent_name", "listing_count", "total_price", "avg_price"
    )
    by_total = global_position(
        summary, [F.col("total_price").desc(), F.col("agent_id").asc()], "_pos_total"
    )
    by_total = rank_from_position(by_total, "_pos_total", ["total_price"], "rank_by_total")
    by_count = global_position(
        by_total, [F.col("listing_count").desc(), F.col("agent_id").asc()], "_pos_count"
    )
    by_count = rank_from_position(by_count, "_pos_count", ["listing_count"], "rank_by_count")
    return by_count.select(
        "agent_id", "agent_name", "listing_count", "total_price", "avg_price",
        F.col("rank_by_total").cast("int").alias("rank_by_total"),
        F.col("rank_by_count").cast("int").alias("rank_by_count"),
    )


AGENT_RANKING_SQL = f"""
SELECT agent_id, agent_name, listing_count, total_price, avg_price,
       CAST(rank() OVER (ORDER BY total_price DESC) AS INTEGER) AS rank_by_total,
       CAST(rank() OVER (ORDER BY listing_count DESC) AS INTEGER) AS rank_by_count
FROM ({AGENT_SUMMARY_SQL})
"""


def portfolio_vs_leader(agents: DataFrame, listings: DataFrame) -> DataFrame:
    """Each agent name's total as a percentage of the largest total; 0 if that is not positive."""
    portfolios = agent_portfolios(agents, listings)
    total = F.coalesce(F.col("total_price"), F.lit(0).cast(MONEY_SUM))
    leader = portfolios.select(F.max(total)).scalar()
    # Doubles can round a share past 100, also the leader's own.
    share = F.when(leader > 0, F.when(total == leader, F.lit(100.0)).otherwise(
        F.least(total.cast("double") * 100.0 / leader.cast("double"), F.lit(100.0)))).otherwise(F.lit(0.0))
    return portfolios.select("agent_name", "total_price", share.alias("share_pct"))


PORTFOLIO_VS_LEADER_SQL = f"""
WITH p AS ({AGENT_PORTFOLIOS_SQL}), m AS (SELECT max(coalesce(total_price, 0)) AS top FROM p)
SELECT agent_name, total_price,
       CASE WHEN total_price = m.top AND m.top > 0 THEN 100.0::DOUBLE
            WHEN m.top > 0 THEN least(100.0, CAST(coalesce(total_price, 0) AS DOUBLE) * 100.0 / CAST(m.top AS DOUBLE))
            ELSE 0.0 END AS share_pct
FROM p, m
"""


def analytics_report(listings: DataFrame, agents: DataFrame, limit: int = 10) -> DataFrame:
    """Four limited analytics sections stacked as (section, position, key, m1, m2, m3)."""
    def section(name, df, order, key, m1, m2, m3):
        page = top_k(df, order, limit)
        return page.select(
            F.lit(name).alias("section"), "position", F.col(key).cast("string").alias("key"),
            F.col(m1).cast("double").alias("m1"), F.col(m2).cast("double").alias("m2"),
            F.coalesce(F.col(m3).cast("double"), F.lit(0.0)).alias("m3"),
        )

    districts = section(
        "district_prices", district_prices(listings),
        [F.col("avg_price").desc(), F.col("district").asc_nulls_first()],
        "district", "listing_count", "avg_price", "avg_net_unit_price",
    )
    ranking = listing_ranking(listings, limit).select(
        F.lit("listing_ranking").alias("section"), "position",
        F.col("listing_id").cast("string").alias("key"),
        F.col("position").cast("double").alias("m1"),
        F.col("district_rank").cast("double").alias("m2"),
        F.col("price").cast("double").alias("m3"),
    )
    # Ordering by rank_by_total, then agent_id, is ordering by total descending, then
    # agent_id; every agent with a larger total is on the page, so ranks taken
    # inside the page are exact and no whole-table numbering is needed.
    by_total = [F.col("total_price").desc(), F.col("agent_id").asc()]
    top_agents = top_k(
        agent_summary(agents, listings).select("agent_id", "agent_name", "listing_count", "total_price"),
        by_total, limit,
    ).withColumn("rank_by_total", F.rank().over(Window.orderBy(F.col("total_price").desc())))
    agents_ranked = top_agents.select(
        F.lit("agent_ranking").alias("section"), "position", F.col("agent_name").cast("string").alias("key"),
        F.col("rank_by_total").cast("double").alias("m1"), F.col("listing_count").cast("double").alias("m2"),
        F.col("total_price").cast("double").alias("m3"),
    )
    rooms = section(
        "room_pivot", room_pivot(listings),
        [F.col("rooms_all").desc(), F.col("district").asc_nulls_first()],
        "district", "rooms_1_1", "rooms_2_1", "rooms_all",
    )
    return districts.unionByName(ranking).unionByName(agents_ranked).unionByName(rooms)


ANALYTICS_REPORT_SQL = f"""
WITH d AS ({DISTRICT_PRICES_SQL}), r AS ({LISTING_RANKING_SQL.replace('LIMIT 100', 'LIMIT 10')}),
     g AS ({AGENT_RANKING_SQL}), p AS ({ROOM_PIVOT_SQL})
SELECT * FROM (
  SELECT 'district_prices' AS section,
         CAST(row_number() OVER (ORDER BY avg_price DESC, district ASC NULLS FIRST) AS INTEGER) AS position,
         district AS key, CAST(listing_count AS DOUBLE) AS m1, avg_price AS m2,
         coalesce(avg_net_unit_price, 0.0) AS m3 FROM d)
WHERE position <= 10
UNION ALL
SELECT 'listing_ranking', position, CAST(listing_id AS VARCHAR), CAST(position AS DOUBLE),
       CAST(district_rank AS DOUBLE), CAST(price AS DOUBLE) FROM r
UNION ALL
SELECT * FROM (
  SELECT 'agent_ranking', CAST(row_number() OVER (ORDER BY rank_by_total, agent_id) AS INTEGER) AS position,
         agent_name, CAST(rank_by_total AS DOUBLE), CAST(listing_count AS DOUBLE),
         CAST(total_price AS DOUBLE) FROM g)
WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'room_pivot', CAST(row_number() OVER (ORDER BY rooms_all DESC, district ASC NULLS FIRST) AS INTEGER)
           AS position,
         district, CAST(rooms_1_1 AS DOUBLE), CAST(rooms_2_1 AS DOUBLE), CAST(rooms_all AS DOUBLE) FROM p)
WHERE position <= 10
"""


def approx_district_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per district of active listings.

    The quantile sketches merge across partitions, so a hot district is never
    sorted in one task; with `accuracy` 10000 the rank error is at most n/10000.
    """
    stats = active_listings(listings).groupBy("district").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(
        "district", "listing_count",
        F.col("_q")[0].cast(MONEY).alias("p50"), F.col("_q")[1].cast(MONEY).alias("p90"),
    )


def approx_listing_reach(notifications: DataFrame) -> DataFrame:
    """Notifications per listing and the number of distinct customers reached.

    The count is exact for every listing: aggregating (listing, customer) pairs first costs less
    than a sketch per listing, and spreads a listing with very many notifications over all tasks.
    """
    pairs = (notifications.where(F.col("listing_id").isNotNull())
             .groupBy("listing_id", "customer_id").agg(F.count(F.lit(1)).alias("_rows")))
    return pairs.groupBy("listing_id").agg(
        F.sum("_rows").alias("notifications"), F.count("customer_id").cast("double").alias("reach_est"))
