"""Key look-ups and id assignment shared by the change jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.ordering import global_position


def flag_matches(df: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add boolean `name`: does `keys` hold the row's `on` values? (never null)"""
    found = keys.select(*on).where(
        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in on))
    ).distinct().withColumn(name, F.lit(True))
    return df.join(found, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def listing_state(df: DataFrame, listings: DataFrame, key: str = "listing_id") -> DataFrame:
    """Add `_listing_exists` and `_listing_active` for the row's listing id.

    When `listings` carries `_created_seq` and `_retired_seq` (listings made
    or retired by requests of the same log), the state is the one at the
    row's `seq`: a listing exists from its creating request on and is retired
    after its retiring request.
    """
    created = F.col("_created_seq") if "_created_seq" in listings.columns else F.lit(None)
    retired = F.col("_retired_seq") if "_retired_seq" in listings.columns else F.lit(None)
    state = listings.select(
        F.col("listing_id").alias(key), F.lit(True).alias("_found"),
        F.coalesce(F.col("active"), F.lit(False)).alias("_active"),
        created.cast("bigint").alias("_made"), retired.cast("bigint").alias("_gone"),
    )
    seq = F.col("seq") if "seq" in df.columns else F.lit(None).cast("bigint")
    exists = F.coalesce(F.col("_found"), F.lit(False)) & (F.col("_made").isNull() | (F.col("_made") < seq))
    active = exists & F.col("_active") & (F.col("_gone").isNull() | (seq < F.col("_gone")))
    return df.join(state, key, "left").select(
        *df.columns,
        exists.alias("_listing_exists"),
        F.coalesce(active, F.lit(False)).alias("_listing_active"),
    )


def known_at(df: DataFrame, parents: DataFrame, key: str, name: str) -> DataFrame:
    """Add boolean `name`: does a parent row with the row's key exist at the row's seq?

    Parents created by requests of the same log carry `_created_seq` and exist
    only for later requests.
    """
    if "_created_seq" not in parents.columns:
        return flag_matches(df, parents, [key], name)
    made = parents.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.coalesce(F.col("_created_seq"), F.lit(-1))).alias("_made_seq")
    )
    joined = df.join(made, key, "left")
    found = F.col("_made_seq").isNotNull() & ((F.col("_made_seq") < 0) | (F.col("_made_seq") < F.col("seq")))
    return joined.withColumn(name, found).drop("_made_seq")


def max_id(table: DataFrame, column: str) -> Column:
    """The table's largest id, 0 when empty, as a scalar subquery."""
    return table.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_next_ids(rows: DataFrame, order: list[Column], table: DataFrame | None, column: str,
                    name: str) -> DataFrame:
    """Consecutive ids above the table's maximum, following `order` (a total order).

    Without a table the ids stay null, for rows that are numbered later together with others. `rows`
    is evaluated twice, so costly ones should be stored first.
    """
    if table is None:
        return rows.withColumn(name, F.lit(None).cast("bigint"))
    numbered = global_position(rows, order, "_n")
    return numbered.withColumn(name, (max_id(table, column) + F.col("_n")).cast("bigint")).drop("_n")
