"""Recommendations from what customers save.

`also_saved` finds, for each listing, the listings most often saved by the same customers. Most watch
lists are short and are counted pair by pair. A list of n listings has n² pairs, so long lists are
counted another way, with the same result:

- A listing's *fans* are the customers with long lists who saved it. Listings with the same fans
  share as many of them with any other listing, so only distinct fan sets are compared, in blocks.
- Among listings that share equally many customers the smallest ids win. Of each fan set only its
  first k + 1 ids can therefore win by shared fans alone. Listings that also share customers with
  short lists are in the pair counts, and get their shared fans added there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.search import active_listings
from estatelens.sources.sinks import materialize

#: Customers whose membership is compared at a time; bounds the memory of a block pair.
FANS = 4096


def shared_fans(ours: list[np.ndarray], theirs: list[np.ndarray]) -> np.ndarray:
    """How many customers each of our sets shares with each of theirs."""
    both = ours + theirs
    known, place = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), [len(x) for x in both])
    total = np.zeros((len(ours), len(theirs)), np.float64)
    for start in range(0, len(known), FANS):
        here = (place >= start) & (place < start + FANS)
        member = np.zeros((len(both), min(FANS, len(known) - start)), np.float32)
        member[row[here], place[here] - start] = 1
        total += member[: len(ours)] @ member[len(ours) :].T
    return total.astype(np.int64)


def nearest_sets(k: int):
    """For rows of two blocks of fan sets: the k + 1 best listings for each set of the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets, fans, other_fans, heads in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = shared_fans([np.array(x) for x in fans], [np.array(x) for x in other_fans])
                first = np.array([h[0] for h in heads])
                out = []
                for own, row in zip(sets, counts, strict=True):
                    best = np.lexsort((first, -row))[: k + 1]
                    out += [(own, other, int(row[i])) for i in best if row[i] for other in heads[i]]
                columns = list(zip(*out, strict=True)) or [[]] * 3
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["_set", "other_id", "common"])

    return run


def _first(rows: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first `k` rows of each group, numbered; Spark limits groups before they move."""
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(name) <= k)


def _by_fans(fans: DataFrame, k: int, block_sets: int) -> DataFrame:
    """(_set, other_id, common): the best k + 1 listings for each distinct fan set."""
    heads = _first(fans.select("_set", "listing_id"), ["_set"], [F.col("listing_id").asc()], k + 1).groupBy("_set").agg(
        F.sort_array(F.collect_list("listing_id")).alias("_heads"))
    sets = materialize(fans.groupBy("_set").agg(F.any_value("_fans").alias("_fans")).join(heads, "_set"))
    count = -(-sets.count() // block_sets)
    if not count:
        return fans.sparkSession.createDataFrame([], "_set long, other_id long, common long")
    blocks = materialize(sets.groupBy(F.pmod(F.xxhash64("_set"), F.lit(count)).cast("int").alias("_block")).agg(
        F.collect_list(F.struct("_set", "_fans", "_heads")).alias("_rows")))
    ours = blocks.select("_rows", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("_block"))
    pairs = ours.join(blocks.select("_block", F.col("_rows").alias("_others")), "_block").select(
        "_rows._set", "_rows._fans", F.col("_others._fans").alias("_other_fans"), "_others._heads")
    found = pairs.mapInArrow(nearest_sets(k), "_set long, other_id long, common long")
    return _first(found, ["_set"], [F.desc("common"), F.col("other_id").asc()], k + 1).drop("position")


def also_saved(saved_listings: DataFrame, listings: DataFrame, k: int = 10, long_list: int = 500,
               block_sets: int = 1024) -> DataFrame:
    """For each active listing the `k` other active ones saved by most of the same customers.

    `common` counts those customers, ties go to the smaller id. A repeated save counts once; rows
    without a customer or listing are ignored. Lists of over `long_list` active listings are
    compared by their sets of customers, `block_sets` sets at a time.
    """
    saves = materialize(saved_listings.where("customer_id is not null").select("customer_id", "listing_id").distinct().join(
        active_listings(listings).select("listing_id"), "listing_id", "left_semi"))
    sizes = saves.groupBy("customer_id").count()
    long_lists = sizes.where(F.col("count") > long_list).select("customer_id")
    short = saves.join(sizes.where(F.col("count").between(2, long_list)).select("customer_id"), "customer_id", "left_semi")
    fans = materialize(saves.join(long_lists, "customer_id", "left_semi").groupBy("listing_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("_fans")).withColumn("_set", F.xxhash64("_fans")))
    # Each pair is counted once, with the smaller id first.
    pairs = short.join(short.select("customer_id", F.col("listing_id").alias("other_id")), "customer_id").where(
        "listing_id < other_id").groupBy("listing_id", "other_id").agg(F.count(F.lit(1)).alias("common"))
    other_fans = fans.select(F.col("listing_id").alias("other_id"), F.col("_fans").alias("_other_fans"))
    counted = pairs.join(fans.select("listing_id", "_fans"), "listing_id", "left").join(other_fans, "other_id", "left").select(
        "listing_id", "other_id",
        (F.col("common") + F.coalesce(F.size(F.array_intersect("_fans", "_other_fans")), F.lit(0))).alias("common"))
    both = F.array(F.struct("listing_id", "other_id"), F.struct(F.col("other_id").alias("listing_id"), F.col("listing_id").alias("other_id")))
    by_pairs = counted.select(F.inline(both), "common")
    by_fans = fans.select("listing_id", "_set").join(_by_fans(fans, k, block_sets), "_set").where(
        "listing_id != other_id").select("listing_id", "other_id", "common")
    # A pair found both ways has its whole count among the pairs.
    best = _first(by_pairs, ["listing_id"], [F.desc("common"), F.col("other_id").asc()], k).drop("position").unionByName(by_fans)
    best = best.groupBy("listing_id", "other_id").agg(F.max("common").alias("common"))
    return _first(best, ["listing_id"], [F.desc("common"), F.col("other_id").asc()], k).select(
        "listing_id", "position", "other_id", "common")


ALSO_SAVED_SQL = """
WITH s AS (SELECT DISTINCT customer_id, listing_id FROM saved_listings JOIN listings USING (listing_id)
           WHERE active AND customer_id IS NOT NULL),
p AS (SELECT a.listing_id, b.listing_id AS other_id, count(*) AS common
      FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.listing_id <> b.listing_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY common DESC, other_id) AS n FROM p)
SELECT listing_id, CAST(n AS INTEGER) AS position, other_id, common FROM r WHERE n <= 10
"""
