"""Change history: the price and field logs with current titles, latest changes.

Log positions run over the whole table; they come from `global_position`, so
no single task sorts the log. The latest row per listing is a `max_by`
aggregate, which combines partially on the map side and so copes with a
listing that has a large share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.search import top_k

def _newest_first():
    return [F.col("changed_at").desc(), F.col("log_id").desc()]


def price_history(price_log: DataFrame, listings: DataFrame, limit: int | None = None) -> DataFrame:
    """Price log rows of existing listings (retired included) with the current title.

    `limit` keeps the newest rows only. Titles are joined after the rows are numbered.
    """
    titles = listings.select("listing_id", "title")
    rows = price_log.join(titles.select("listing_id"), "listing_id", "left_semi")
    return top_k(rows, _newest_first(), limit, position_type="bigint").join(titles, "listing_id").select(
        "position", "log_id", "listing_id", "title", "old_price", "new_price", "change_pct",
        "changed_at", "note",
    )


PRICE_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY p.changed_at DESC, p.log_id DESC) AS position,
       p.log_id, p.listing_id, l.title, p.old_price, p.new_price, p.change_pct, p.changed_at, p.note
FROM price_log p JOIN listings l ON l.listing_id = p.listing_id
"""


def listing_history(listing_log: DataFrame, listings: DataFrame, limit: int | None = None) -> DataFrame:
    """Every field log row with the listing's current title where one exists.

    `limit` keeps the newest rows only. Titles are joined after the rows are numbered.
    """
    titles = listings.select("listing_id", "title")
    rows = top_k(listing_log, _newest_first(), limit, position_type="bigint")
    return rows.join(titles, "listing_id", "left").select(
        "position", "log_id", "listing_id", "title", "action", "field", "old_value", "new_value",
        "changed_at", "actor", "note",
    )


LISTING_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY g.changed_at DESC, g.log_id DESC) AS position,
       g.log_id, g.listing_id, l.title, g.action, g.field, g.old_value, g.new_value, g.changed_at,
       g.actor, g.note
FROM listing_log g LEFT JOIN listings l ON l.listing_id = g.listing_id
"""

PRICE_LOG_COLUMNS = ("log_id", "old_price", "new_price", "change_pct", "changed_at", "note")


def latest_price_change(price_log: DataFrame) -> DataFrame:
    """Per listing, its price log row with the highest log_id."""
    latest = price_log.groupBy("listing_id").agg(
        F.max_by(F.struct(*PRICE_LOG_COLUMNS), "log_id").alias("_row")
    )
    return latest.select("listing_id", *[F.col("_row")[c].alias(c) for c in PRICE_LOG_COLUMNS])


LATEST_PRICE_CHANGE_SQL = """
SELECT listing_id, log_id, old_price, new_price, change_pct, changed_at, note
FROM price_log QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY log_id DESC) = 1
"""


def price_log_reconcile(price_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Does each listing's latest logged price equal its current price?"""
    latest = latest_price_change(price_log).select(
        "listing_id", "log_id", F.col("new_price").alias("logged_price")
    )
    return latest.join(
        listings.select("listing_id", F.col("price").alias("current_price")), "listing_id", "inner"
    ).select(
        "listing_id", "log_id", "logged_price", "current_price",
        (F.col("logged_price") == F.col("current_price")).alias("consistent"),
    )


PRICE_LOG_RECONCILE_SQL = f"""
SELECT p.listing_id, p.log_id, p.new_price AS logged_price, l.price AS current_price,
       p.new_price = l.price AS consistent
FROM ({LATEST_PRICE_CHANGE_SQL}) p JOIN listings l ON l.listing_id = p.listing_id
"""
