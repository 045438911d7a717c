"""Whole-table row numbers and ranks without a single-partition window.

`row_number()` over a window with no partition key moves every row into one
task. Here rows are range-partitioned on the full sort key (the sampled bounds
split even a hot leading value by the later key columns), sorted inside each
partition, and numbered locally; a tiny table of per-partition counts gives
each partition its offset. The numbered frame is checkpointed first, so the
counts and the numbers come from the same materialised rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import checkpoint_root


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    materialize_input: bool = False) -> DataFrame:
    """Add `name` = 1..n following `order`, which must be a total order.

    Range partitioning evaluates its input twice (once to sample bounds, once
    to shuffle); `materialize_input` checkpoints a costly input first so both
    passes read the stored rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if materialize_input:
        df = df.checkpoint(eager=True)
    numbered = (
        # No fixed partition count: adaptive execution may merge neighbouring ranges, which keeps
        # them in order, and the numbered rows are checkpointed before they are counted.
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # One row per partition: its size is bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over all rows before each, following `order` (a total order).

    As with positions, rows are range-partitioned, and each partition starts from the sum of those
    before it. `value` must not be null.
    """
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count.
    return parts.join(F.broadcast(starts), "_part").withColumn(
        name, F.col("_start") + F.coalesce(F.sum(value).over(before), F.lit(0))).drop("_part", "_start")


def running_largest(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add `name`: the largest `value` of all rows before each, following `order` (a total order).

    Null if no row before has a value. Partitions start from the largest of those before them.
    """
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part").agg(F.max(value).alias("_max")).select(
        "_part", F.max("_max").over(earlier).alias("_start"))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count.
    return parts.join(F.broadcast(starts), "_part").withColumn(
        name, F.greatest("_start", F.max(value).over(before))).drop("_part", "_start")


def group_position(df: DataFrame, keys: list[str], order: list[Column],
                   name: str = "position") -> DataFrame:
    """Number rows 1..n within each group of `keys`, following `order`.

    Rows are numbered over the whole table in (keys, order) order, and each
    group's first number is subtracted. Unlike a window partitioned by the
    keys, a group holding a large share of the rows is spread over many tasks.
    """
    numbered = global_position(df, [F.col(k).asc() for k in keys] + order, "_global")
    renamed = [f"_group_key{i}" for i in range(len(keys))]
    firsts = numbered.groupBy(*keys).agg(F.min("_global").alias("_first")).select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_first"
    )
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return (
        numbered.join(firsts, cond, "inner")
        .withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("int"))
        .drop("_global", "_first", *renamed)
    )


def previous_in_group(df: DataFrame, keys: list[str], order: list[Column],
                      values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add `prev_<v>` = v of the previous row in the same key group (null for the first).

    A `lag()` over a window partitioned by the keys puts a hot key in one
    task; here rows are numbered over the whole table in (keys, order) order
    and joined to their predecessor on the number, an equi-join on a unique,
    evenly spread key.
    """
    numbered = global_position(df, [F.col(k).asc() for k in keys] + order, "_pos",
                               materialize_input=True)
    before = numbered.select(
        (F.col("_pos") + 1).alias("_pos"),
        *[F.col(k).alias(f"_prev_key_{k}") for k in keys],
        *[F.col(v).alias(f"_prev_val_{v}") for v in values],
    )
    joined = numbered.join(before, "_pos", "left")
    same = reduce_and([F.col(k).eqNullSafe(F.col(f"_prev_key_{k}")) for k in keys])
    for v in values:
        joined = joined.withColumn(f"{prefix}{v}", F.when(same, F.col(f"_prev_val_{v}")))
    joined = joined.withColumn(f"{prefix}exists", F.coalesce(same, F.lit(False)))
    return joined.drop("_pos", *[f"_prev_key_{k}" for k in keys], *[f"_prev_val_{v}" for v in values])


def reduce_and(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def rank_from_position(df: DataFrame, position: str, keys: list[str], name: str) -> DataFrame:
    """Standard rank: the smallest position among rows with equal `keys`.

    Grouping (with map-side partial aggregation) and a join replace a window
    partitioned by the key, which would put a hot value in one task.
    """
    renamed = [f"_rank_key{i}" for i in range(len(keys))]
    firsts = df.groupBy(*keys).agg(F.min(position).alias(name)).select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)], name
    )
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return df.join(firsts, cond, "inner").drop(*renamed)


def latest_in_group(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the last non-null `value` at or before each row of its key, following `order`.

    Rows are range-partitioned by key and order, so a hot key is spread over many tasks. A key that
    goes on in the next partition hands its latest value over: one row per key and partition.
    """
    parts = df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id())
    checkpoint_root(df.sparkSession)
    parts = parts.checkpoint(eager=True)
    so_far = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = parts.withColumn("_here", F.last(value, ignorenulls=True).over(so_far))
    ends = parts.groupBy(key, "_part").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value)))[value].alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.withColumn("_handed", F.last("_end", ignorenulls=True).over(earlier)).where(
        "_handed IS NOT NULL").drop("_end")
    return here.join(handed, [key, "_part"], "left").withColumn(
        name, F.coalesce("_here", "_handed")).drop("_part", "_here", "_handed")


def latest_values(df: DataFrame, key: str, order: list[Column], values: list[str]) -> DataFrame:
    """Fill each of `values` with its last non-null value at or before each row of its key.

    Like `latest_in_group` for several columns at once; `order` may descend.
    """
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")).checkpoint(eager=True)
    so_far = Window.partitionBy("_part", key).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    ends = parts.groupBy(key, "_part").agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_row"))).alias(f"_end_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(key, "_part", *[
        F.last(f"_end_{v}", ignorenulls=True).over(earlier).alias(f"_handed_{v}") for v in values])
    here = parts.withColumns({v: F.last(v, ignorenulls=True).over(so_far) for v in values})
    return here.join(handed, [key, "_part"]).select(*[
        F.coalesce(v, f"_handed_{v}").alias(v) if v in values else F.col(v) for v in df.columns])
