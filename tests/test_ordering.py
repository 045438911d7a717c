"""Whole-table numbering helpers against Spark's single-partition window forms."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from estatelens.functions.ordering import (
    global_position,
    group_position,
    previous_in_group,
    rank_from_position,
    running_total,
)


def sample(spark, n=3000, seed=3):
    rng = random.Random(seed)
    # One key holds about a third of the rows, as a hot key would.
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None]), rng.randint(0, 50)) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, k bigint, v int").repartition(7)


def test_global_position_equals_row_number(spark):
    df = sample(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in global_position(df, order).collect()}
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_global_position_ignores_partitioning(spark):
    df = sample(spark)
    order = [F.col("k").asc(), F.col("id").asc()]
    one = {r["id"]: r["position"] for r in global_position(df.coalesce(1), order).collect()}
    many = {r["id"]: r["position"] for r in global_position(df.repartition(13), order).collect()}
    assert one == many and sorted(one.values()) == list(range(1, 3001))


def test_group_position_and_rank(spark):
    df = sample(spark)
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), F.col("id").asc())
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    got = {r["id"]: r["position"] for r in group_position(df, ["k"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    assert got == want
    numbered = global_position(df, [F.col("v").desc(), F.col("id").asc()], "_p")
    ranked = {r["id"]: r["rk"] for r in rank_from_position(numbered, "_p", ["v"], "rk").collect()}
    expect = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    assert ranked == expect


def test_previous_in_group_equals_lag(spark):
    df = sample(spark)
    w = Window.partitionBy("k").orderBy("id")
    want = {r["id"]: r["lv"] for r in df.withColumn("lv", F.lag("v").over(w)).collect()}
    got = {r["id"]: r["prev_v"] for r in previous_in_group(df, ["k"], [F.col("id").asc()], ["v"]).collect()}
    assert got == want


def test_running_total_equals_a_plain_sum(spark):
    rows = [(i * 7 % 101, i % 5) for i in range(101)]
    got = running_total(spark.createDataFrame(rows, "k long, n long").repartition(6), [F.col("k").asc()], "n", "before").orderBy("k").collect()
    total = 0
    for (k, n), r in zip(sorted(rows), got, strict=True):
        assert tuple(r) == (k, n, total)
        total += n
