"""Market reports that are kept up to date by changes alone.

A report's state counts active listings by group and price. Taking a changed listing's old row out of
the counts and putting its new one in updates sums and averages, and also the minimum and maximum:
when the cheapest listing goes, the next price is still there. Reports are made from the state, so
after any set of changes they equal those made anew from all listings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.expressions import unit_price
from estatelens.operators.analytics import district_figures
from estatelens.operators.search import active_listings

KEYS = ("district", "agent_id", "price")


def district_state(listings: DataFrame) -> DataFrame:
    """Active listings by district and price: how many, their net unit prices, and room layouts."""
    unit = unit_price("price", "net_m2")
    return active_listings(listings).groupBy("district", "price").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(unit), F.lit(0)).cast("decimal(38,13)").alias("unit_total"),
        F.count(unit).alias("unit_count"), F.count_if(F.col("rooms") == "1+1").alias("rooms_1_1"),
        F.count_if(F.col("rooms") == "2+1").alias("rooms_2_1"))


def agent_state(listings: DataFrame) -> DataFrame:
    """How many active listings each agent has at each price."""
    return active_listings(listings).groupBy("agent_id", "price").agg(F.count(F.lit(1)).alias("n"))


def refreshed(state: DataFrame, build: Callable[[DataFrame], DataFrame], old: DataFrame, new: DataFrame) -> DataFrame:
    """The state after some listings changed: `old` and `new` hold their rows before and after.

    `build` is the function that made the state. A listing that was made has no old row, one that is
    unchanged may be in both.
    """
    keys = [c for c in state.columns if c in KEYS]
    counts = [c for c in state.columns if c not in KEYS]
    kinds = dict(state.dtypes)
    gone = build(old).select(*keys, *[(-F.col(c)).cast(kinds[c]).alias(c) for c in counts])
    summed = state.unionByName(build(new)).unionByName(gone).groupBy(*keys).agg(
        *[F.sum(c).cast(kinds[c]).alias(c) for c in counts])
    return summed.where("n > 0")


def district_prices(state: DataFrame) -> DataFrame:
    """The district price report from `district_state`."""
    return district_figures(state.groupBy("district").agg(
        F.sum("n").alias("listing_count"), F.sum(F.col("price") * F.col("n")).cast("decimal(38,2)").alias("_total"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.sum(F.when(F.col("unit_count") > 0, F.col("unit_total"))).alias("_unit_total"), F.sum("unit_count").alias("_unit_count")))


def room_pivot(state: DataFrame) -> DataFrame:
    """The room layout report from `district_state`."""
    return state.groupBy("district").agg(
        F.sum("rooms_1_1").alias("rooms_1_1"), F.sum("rooms_2_1").alias("rooms_2_1"), F.sum("n").alias("rooms_all")).select(
        "district", "rooms_1_1", "rooms_2_1", (F.col("rooms_all") - F.col("rooms_1_1") - F.col("rooms_2_1")).alias("rooms_other"), "rooms_all")


def agent_totals(state: DataFrame) -> DataFrame:
    """Count, total, minimum and maximum price per agent, which the agent reports are made from."""
    return state.groupBy("agent_id").agg(
        F.sum("n").alias("listing_count"), F.sum(F.col("price") * F.col("n")).cast("decimal(28,2)").alias("total_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def with_changed(report: DataFrame, before: DataFrame) -> DataFrame:
    """Add `changed`: whether a district is new or any of its figures differs from the report before."""
    figures = [c for c in before.columns if c != "district"]
    old = before.select(F.col("district").alias("_district"), F.struct(*figures).alias("_before"))
    return report.join(old, F.col("district").eqNullSafe(F.col("_district")), "left").select(
        *report.columns, (~F.col("_before").eqNullSafe(F.struct(*figures))).alias("changed"))
