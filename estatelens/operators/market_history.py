"""What the logs tell about the market: past states, price paths, stale adverts, time on market.

Log rows are reduced per listing (and month) with aggregates that combine on the map side before
anything is joined or ordered, so a listing or district with a large share of the rows stays spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.ordering import group_position, latest_in_group, latest_values, previous_in_group
from estatelens.operators.changes import change_pct
from estatelens.operators.search import active_listings

# Text that a logged number may have; \A and \z also rule out a line break at the end.
_WHOLE = r"\A-?[0-9]+\z"
_MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"


def logged_value(text: Column, kind: str) -> Column:
    """A value from the log under its column's type; null if the text is no such number."""
    if kind == "string":
        return text
    return F.when(text.rlike(_MONEY if kind.startswith("decimal") else _WHOLE), text.try_cast(kind))


def listings_as_of(listings: DataFrame, listing_log: DataFrame, moment: str) -> DataFrame:
    """The listings as they stood at `moment`, by undoing the changes logged after it.

    The earliest later change of a field holds the value it had. A listing whose earliest later
    CREATE or DELETE is a CREATE did not exist yet; before a DELETE it was active. Logged text that
    is no number of the column's type gives null.
    """
    fields = [c for c in listings.columns if c not in ("listing_id", "active")]

    def first(condition: Column, value: str) -> Column:
        return F.min(F.when(condition, F.struct("changed_at", "log_id", value)))

    changed = F.col("action").isin("UPDATE", "PRICE_UPDATE")
    later = listing_log.where(F.col("changed_at") > F.lit(moment).cast("timestamp_ntz")).groupBy("listing_id").agg(
        first(F.col("action").isin("CREATE", "DELETE"), "action")["action"].alias("_life"),
        *[first(changed & (F.col("field") == c), "old_value").alias(f"_{c}") for c in fields],
    )

    def restored(name: str) -> Column:
        old = logged_value(F.col(f"_{name}")["old_value"], listings.schema[name].dataType.simpleString())
        return F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(old).alias(name)

    found = listings.join(later, "listing_id", "left").where("_life IS NULL OR _life <> 'CREATE'")
    active = F.when(F.col("_life") == "DELETE", True).otherwise(F.col("active")).alias("active")
    return found.select(*[active if c == "active" else restored(c) if c in fields else c for c in listings.columns])


def listing_versions(listings: DataFrame, listing_log: DataFrame) -> DataFrame:
    """Every listing's history as versions that hold from `valid_from` up to, but not at, `valid_to`.

    The versions that cover a moment are the rows of `listings_as_of` for it. Going back in time, each moment
    with logged changes ends a version, which has the values those changes replaced and otherwise those of
    the version after it. Touching versions without a difference are one; times at which a listing did not
    exist have none.
    """
    fields = [c for c in listings.columns if c not in ("listing_id", "active")]
    kinds = dict(listings.dtypes)

    def first(condition: Column, value: Column) -> Column:
        return F.min_by(F.when(condition, F.struct(value.alias("v"))), F.when(condition, F.col("log_id")))

    # Null stands for the active flag of a listing that does not exist.
    changed, before_delete = F.col("action").isin("UPDATE", "PRICE_UPDATE"), F.when(F.col("action") == "DELETE", True)
    past = listing_log.join(listings.select("listing_id"), "listing_id", "left_semi").groupBy(
        "listing_id", F.col("changed_at").alias("valid_to")).agg(
        first(F.col("action").isin("CREATE", "DELETE"), F.struct(before_delete.isNotNull().alias("exists"), before_delete.alias("active"))).alias("active"),
        *[first(changed & (F.col("field") == c), logged_value(F.col("old_value"), kinds[c])).alias(c) for c in fields],
    )
    now = listings.select(
        "listing_id", F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.struct(F.struct(F.lit(True).alias("exists"), "active").alias("v")).alias("active"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in fields])
    filled = latest_values(now.unionByName(past), "listing_id", [F.col("valid_to").desc_nulls_first()], ["active", *fields])
    states = filled.select("listing_id", "valid_to", F.col("active.v.exists").alias("_exists"), F.struct(
        *[F.col(f"{c}.v.active" if c == "active" else f"{c}.v").alias(c) for c in listings.columns if c != "listing_id"]).alias("_row"))
    # A state begins where the one before it ends, and ends where the next different one begins.
    in_time = [F.col("valid_to").asc_nulls_last()]
    states = previous_in_group(states, ["listing_id"], in_time, ["valid_to", "_exists", "_row"])
    same = F.col("prev_exists") & (F.col("_exists") == F.col("prev__exists")) & (
        ~F.col("_exists") | F.col("_row").eqNullSafe(F.col("prev__row")))
    starts = states.where(~same).select("listing_id", F.col("prev_valid_to").alias("valid_from"), "_exists", "_row")
    runs = previous_in_group(starts, ["listing_id"], [F.col("valid_from").desc_nulls_last()], ["valid_from"])
    versions = group_position(runs.where("_exists"), ["listing_id"], [F.col("valid_from").asc_nulls_first()], "version")
    return versions.select("listing_id", F.col("version").cast("bigint").alias("version"), "valid_from",
                           F.col("prev_valid_from").alias("valid_to"), *[
                               F.col(f"_row.{c}").alias(c) for c in listings.columns if c != "listing_id"])


def _old(field: str, kind: str = "") -> str:
    pattern = r"-?[0-9]+(\.[0-9]{1,2})?" if kind.startswith("DECIMAL") else "-?[0-9]+"
    value = f"CASE WHEN regexp_full_match(x.old_value, '{pattern}') THEN TRY_CAST(x.old_value AS {kind}) END" if kind else "x.old_value"
    return (f"CASE WHEN EXISTS (SELECT 1 FROM firsts x WHERE x.listing_id = l.listing_id AND x.field = '{field}') "
            f"THEN (SELECT {value} FROM firsts x WHERE x.listing_id = l.listing_id AND x.field = '{field}') "
            f"ELSE l.{field} END AS {field}")


LISTINGS_AS_OF_SQL = f"""
WITH later AS (SELECT * FROM listing_log WHERE changed_at > TIMESTAMP '2025-07-01 00:00:00'),
firsts AS (SELECT listing_id, field, old_value FROM later WHERE action IN ('UPDATE', 'PRICE_UPDATE')
           QUALIFY row_number() OVER (PARTITION BY listing_id, field ORDER BY changed_at, log_id) = 1),
life AS (SELECT listing_id, action FROM later WHERE action IN ('CREATE', 'DELETE')
         QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at, log_id) = 1)
SELECT l.listing_id, {_old('agent_id', 'BIGINT')}, {_old('title')}, {_old('price', 'DECIMAL(18,2)')}, {_old('city')},
       {_old('district')}, {_old('neighborhood')}, {_old('property_type')}, {_old('gross_m2', 'INTEGER')},
       {_old('net_m2', 'INTEGER')}, {_old('rooms')}, coalesce(f.action = 'DELETE', false) OR l.active AS active
FROM listings l LEFT JOIN life f ON f.listing_id = l.listing_id
WHERE f.action IS NULL OR f.action <> 'CREATE'
"""


def listing_price_trend(price_log: DataFrame) -> DataFrame:
    """Per logged listing: its prices in time order and the change from the first to the last."""
    steps = F.sort_array(F.collect_list(F.struct("changed_at", "log_id", "new_price")))
    paths = price_log.groupBy("listing_id").agg(steps.alias("_steps")).withColumn(
        "path", F.transform("_steps", lambda s: F.struct(s["changed_at"].alias("changed_at"), s["new_price"].alias("new_price"))))
    first, last = F.element_at("path", 1)["new_price"], F.element_at("path", -1)["new_price"]
    return paths.select("listing_id", "path", (last - first).cast("decimal(19,2)").alias("total_change"),
                        change_pct(first, last).alias("total_change_pct"))


LISTING_PRICE_TREND_SQL = """
WITH p AS (SELECT listing_id, list({'changed_at': changed_at, 'new_price': new_price} ORDER BY changed_at, log_id) AS path,
                  arg_min(new_price, (changed_at, log_id)) AS a, arg_max(new_price, (changed_at, log_id)) AS b
           FROM price_log GROUP BY listing_id)
SELECT listing_id, path, CAST(b - a AS DECIMAL(19,2)) AS total_change,
       CASE WHEN a <> 0 THEN sign(b - a) * ((CAST(abs(b - a) * 100 AS HUGEINT) * 20000 + CAST(abs(a) * 100 AS HUGEINT))
            // (CAST(abs(a) * 100 AS HUGEINT) * 2)) / 100.0 END AS total_change_pct
FROM p
"""


def stale_listings(listings: DataFrame, agents: DataFrame, price_log: DataFrame, listing_log: DataFrame,
                   cutoff: str) -> DataFrame:
    """Active listings without a logged change since `cutoff`, numbered per agent, longest untouched first."""
    logged = price_log.select("listing_id", "changed_at").unionByName(listing_log.select("listing_id", "changed_at"))
    latest = logged.groupBy("listing_id").agg(F.max("changed_at").alias("last_change_at"))
    stale = active_listings(listings).select("agent_id", "listing_id", "title", "price").join(
        latest, "listing_id", "left").where(
        F.col("last_change_at").isNull() | (F.col("last_change_at") < F.lit(cutoff).cast("timestamp_ntz")))
    numbered = group_position(stale, ["agent_id"], [F.col("last_change_at").asc_nulls_first(), F.col("listing_id").asc()])
    return numbered.join(agents.select("agent_id", "agent_name"), "agent_id", "left").select(
        "agent_id", "agent_name", F.col("position").cast("bigint").alias("position"), "listing_id", "title", "price",
        "last_change_at")


STALE_LISTINGS_SQL = """
WITH c AS (SELECT listing_id, max(changed_at) AS last_change_at
           FROM (SELECT listing_id, changed_at FROM price_log UNION ALL SELECT listing_id, changed_at FROM listing_log)
           GROUP BY listing_id)
SELECT l.agent_id, a.agent_name,
       row_number() OVER (PARTITION BY l.agent_id ORDER BY c.last_change_at NULLS FIRST, l.listing_id) AS position,
       l.listing_id, l.title, l.price, c.last_change_at
FROM listings l LEFT JOIN c ON c.listing_id = l.listing_id LEFT JOIN agents a ON a.agent_id = l.agent_id
WHERE l.active AND (c.last_change_at IS NULL OR c.last_change_at < TIMESTAMP '2025-07-01 00:00:00')
"""


def _mean_cents(total: str, count: str) -> Column:
    """total ÷ count rounded half up to 2 places, in whole numbers so that it is rounded only once."""
    cents, n = (F.abs(total) * 100).cast("decimal(30,0)"), F.col(count).cast("decimal(18,0)")
    mean = F.call_function("div", cents * 2 + n, n * 2).cast("decimal(20,0)") / 100
    return F.when(F.col(total) < 0, -mean).otherwise(mean).cast("decimal(18,2)")


def district_price_trend(listings: DataFrame, price_log: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Average price per district and month over the listings that are active now.

    Each listing enters the first month with the price it had before its logged changes; later
    months add only what changed. So no row is repeated for every month.
    """
    start, end = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    month = F.greatest(F.trunc("changed_at", "month"), start)
    monthly = price_log.groupBy("listing_id", month.alias("month")).agg(
        F.min(F.struct("changed_at", "log_id", "old_price"))["old_price"].alias("_old"),
        F.max(F.struct("changed_at", "log_id", "new_price"))["new_price"].alias("_new"),
    )
    # At most one row per month and listing reaches this window.
    before = F.lag("_new").over(Window.partitionBy("listing_id").orderBy("month"))
    steps = monthly.withColumn("_before", before)
    joined = active_listings(listings).select("listing_id", "district", "price").join(steps, "listing_id", "left")
    enters = F.struct(start.alias("month"), F.lit(1).alias("n"),
                      F.coalesce("_old", "price").cast("decimal(19,2)").alias("amount"))
    moves = F.struct(F.col("month"), F.lit(0).alias("n"),
                     (F.col("_new") - F.coalesce("_before", "_old")).cast("decimal(19,2)").alias("amount"))
    parts = F.filter(F.array(F.when(F.col("_before").isNull(), enters), F.when(F.col("month") <= end, moves)),
                     lambda x: x.isNotNull())
    sums = joined.select("district", F.inline(parts)).groupBy("district", "month").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    # Every district has a row for the first month; the others are made from it.
    later = F.filter(F.sequence(start, end, F.expr("interval 1 month")), lambda m: m > start)
    empty = F.transform(later, lambda m: F.struct(m.alias("month"), F.lit(0).cast("bigint").alias("n"),
                                           F.lit(0).cast("decimal(29,2)").alias("amount")))
    own = F.array(F.struct("month", "n", F.col("amount").cast("decimal(29,2)").alias("amount")))
    filled = sums.select("district", F.inline(F.when(F.col("month") == start, F.concat(own, empty)).otherwise(own)))
    by_month = Window.partitionBy("district").orderBy("month")
    totals = filled.groupBy("district", "month").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        "district", "month", F.sum("n").over(by_month).alias("listing_count"),
        F.sum("amount").over(by_month).cast("decimal(28,2)").alias("_total"))
    means = totals.withColumn("avg_price", _mean_cents("_total", "listing_count"))
    return means.select("district", "month", "listing_count", "avg_price",
                        change_pct(F.lag("avg_price").over(by_month), F.col("avg_price")).alias("change_pct"))


DISTRICT_PRICE_TREND_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
e AS (SELECT listing_id, arg_min(old_price, (changed_at, log_id)) AS old_price FROM price_log GROUP BY listing_id),
p AS (SELECT m.month, g.listing_id, arg_max(g.new_price, (g.changed_at, g.log_id)) AS price
      FROM m JOIN price_log g ON g.changed_at < m.month + INTERVAL 1 MONTH GROUP BY ALL),
t AS (SELECT l.district, m.month, count(*) AS n, sum(coalesce(p.price, e.old_price, l.price)) AS total
      FROM listings l CROSS JOIN m LEFT JOIN p ON p.listing_id = l.listing_id AND p.month = m.month
      LEFT JOIN e ON e.listing_id = l.listing_id WHERE l.active GROUP BY ALL),
a AS (SELECT *, CAST((CAST(total * 100 AS HUGEINT) * 2 + n) // (2 * n) AS HUGEINT) AS cents FROM t),
b AS (SELECT *, lag(cents) OVER (PARTITION BY district ORDER BY month) AS prev FROM a)
SELECT district, month, CAST(n AS BIGINT) AS listing_count, CAST(CAST(cents AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS avg_price,
       CASE WHEN prev <> 0 THEN sign(cents - prev) * ((abs(cents - prev) * 20000 + prev) // (2 * prev)) / 100.0 END AS change_pct
FROM b
"""


def saved_price_drops(saved_listings: DataFrame, listings: DataFrame, price_log: DataFrame) -> DataFrame:
    """Saved active listings that cost less now than when they were saved."""
    saves = saved_listings.join(active_listings(listings).select("listing_id"), "listing_id", "left_semi")
    # A price logged at the moment of the save counts, so log rows come before saves.
    events = price_log.select(
        "listing_id", F.col("changed_at").alias("_at"), F.col("log_id").alias("_log"), "new_price",
        F.lit(None).cast("bigint").alias("customer_id"), F.lit(False).alias("_save"),
    ).unionByName(saves.select(
        "listing_id", F.col("saved_at").alias("_at"), F.lit(2**63 - 1).alias("_log"),
        F.lit(None).cast("decimal(18,2)").alias("new_price"), "customer_id", F.lit(True).alias("_save")))
    priced = latest_in_group(events, "listing_id", ["_at", "_log", "customer_id"], "new_price", "_then").where("_save")
    opening = price_log.groupBy("listing_id").agg(
        F.min(F.struct("changed_at", "log_id", "old_price"))["old_price"].alias("_opening"))
    saved_price = F.coalesce("_then", "_opening")
    return priced.join(opening, "listing_id").join(listings.select("listing_id", "price"), "listing_id").where(
        F.col("price") < saved_price).select(
        "customer_id", "listing_id", F.col("_at").alias("saved_at"), saved_price.alias("saved_price"), "price",
        (F.lit(0.0) - change_pct(saved_price, F.col("price"))).alias("drop_pct"))


SAVED_PRICE_DROPS_SQL = """
WITH e AS (SELECT listing_id, arg_min(old_price, (changed_at, log_id)) AS old_price FROM price_log GROUP BY listing_id),
s AS (SELECT s.customer_id, s.listing_id, s.saved_at, l.price, coalesce(
        (SELECT arg_max(p.new_price, (p.changed_at, p.log_id)) FROM price_log p
         WHERE p.listing_id = s.listing_id AND p.changed_at <= s.saved_at), e.old_price) AS saved_price
      FROM saved_listings s JOIN listings l ON l.listing_id = s.listing_id AND l.active
      JOIN e ON e.listing_id = s.listing_id)
SELECT customer_id, listing_id, saved_at, saved_price, price,
       CASE WHEN saved_price <> 0 THEN ((CAST((saved_price - price) * 100 AS HUGEINT) * 20000 + CAST(saved_price * 100 AS HUGEINT))
            // (CAST(saved_price * 100 AS HUGEINT) * 2)) / 100.0 END AS drop_pct
FROM s WHERE price < saved_price
"""


def time_on_market(listing_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Per district: how many days adverts stood between a CREATE and the DELETE that follows it."""
    ends = listing_log.where(F.col("action").isin("CREATE", "DELETE")).select(
        "listing_id", F.col("changed_at").alias("_at"), "log_id", "action",
        F.when(F.col("action") == "CREATE", F.col("changed_at")).alias("_created"))
    adverts = previous_in_group(ends, ["listing_id"], [F.col("_at").asc(), F.col("log_id").asc()], ["_created"]).where(
        "action = 'DELETE' AND prev__created IS NOT NULL").withColumnRenamed("prev__created", "_from")
    micros = F.unix_micros(F.col("_at").cast("timestamp")) - F.unix_micros(F.col("_from").cast("timestamp"))
    days = adverts.select("listing_id", (micros / 1000000 / 86400).alias("_days")).join(
        listings.select("listing_id", "district"), "listing_id").select("district", "_days")
    numbered = group_position(days, ["district"], [F.col("_days").asc()])
    sizes = days.groupBy(F.col("district").alias("_district")).agg(
        F.count(F.lit(1)).alias("adverts"), F.avg("_days").alias("avg_days"))
    middle = F.col("position").between(F.expr("(adverts + 1) div 2"), F.expr("(adverts + 2) div 2"))
    return numbered.join(sizes, F.col("district").eqNullSafe(F.col("_district"))).where(middle).groupBy(
        "district", "adverts", "avg_days").agg(F.avg("_days").alias("median_days"))


TIME_ON_MARKET_SQL = """
WITH c AS (SELECT listing_id, action, changed_at, lag(action) OVER w AS before, lag(changed_at) OVER w AS created
           FROM listing_log WHERE action IN ('CREATE', 'DELETE')
           WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at, log_id)),
d AS (SELECT l.district, date_diff('microsecond', created, changed_at) / 1000000.0 / 86400 AS days
      FROM c JOIN listings l ON l.listing_id = c.listing_id WHERE action = 'DELETE' AND before = 'CREATE')
SELECT district, CAST(count(*) AS BIGINT) AS adverts, avg(days) AS avg_days, median(days) AS median_days
FROM d GROUP BY district
"""
