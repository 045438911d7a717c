"""Draw documents so that their words are distributed as in a target collection.

Word sequences are hashed into buckets. A bucket's gain is the logarithm of how much more common it
is in the target than in the corpus, and a document's weight is the sum of its buckets' gains.
Adding a fixed random term per document to the weights and taking the highest scores draws without
replacement in proportion to the weights (importance resampling).

The highest scores are found by parallel sorting with regular samples: every task sorts its own
run, evenly spaced rows of all runs give splitters, the segments between them are exchanged and
merged, and the sizes of the segments before it give each row its exact rank. Only segments that
reach into the draw are exchanged.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, stored, text_slices
from estatelens.llm.words import WordNumbers, split_words
from estatelens.session import shuffle_partitions

#: Sampled rows for each segment of the exchange.
SAMPLES = 8
LAST = (1 << 63) - 1


class Buckets:
    """Bucket numbers of all runs of 1 to `longest` words of a text."""

    def __init__(self, count: int, longest: int):
        self.longest = longest
        self.numbers = WordNumbers(lambda feature: zlib.crc32(feature) % count)

    def __call__(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        runs = chain(words, *((b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)) for n in range(2, self.longest + 1)))
        return np.fromiter(map(self.numbers.__getitem__, runs), np.int64)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> dict[int, int]:
    """How many features of all `texts` fall into each bucket. Tasks send one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(buckets, np.int64), Buckets(buckets, longest)
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                found = [number(t) for t in batch.column(0)[a:b].to_pylist()]
                total += np.bincount(np.concatenate(found), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.record_batch([pa.array(full), pa.array(total[full])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return {r["bucket"]: r["n"] for r in counted.collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """floor(1000 ln) of how much more common each bucket is in the target, counts raised by one."""
    all_corpus, all_target = float(sum(corpus.values()) + buckets), float(sum(target.values()) + buckets)
    return np.array([math.floor(1000 * math.log(
        (target.get(i, 0) + 1) * all_corpus / ((corpus.get(i, 0) + 1) * all_target))) for i in range(buckets)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """Replace each text by its number of words and of features, and its weight."""
    packed = rest_packed(documents, ["doc_id", "text"], ["n_words", "n_features", "weight", "score", "rank"])
    schema = packed.drop("text").withColumns({c: F.lit(0).cast("long") for c in ("n_words", "n_features", "weight")}).schema
    shared = documents.sparkSession.sparkContext.broadcast(gains)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        number = Buckets(len(own), longest)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                part, rows = batch.slice(a, b - a), []
                for text in part.column(1).to_pylist():
                    found = number(text)
                    # Of n words there are n runs of one, n - 1 of two, and so on.
                    rows.append((len(split_words(text)) if longest > 1 else len(found), len(found), int(own[found].sum())))
                yield pa.record_batch([part.column(0), part.column(2), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))], names=names)

    return packed.mapInArrow(run, schema)


def sort_keys(score: np.ndarray, tie: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Byte strings that sort like falling scores, then rising ties and places."""
    top = np.int64(-(1 << 63))
    columns = [(~score ^ top).view(np.uint64), (tie ^ top).view(np.uint64), place.view(np.uint64)]
    return np.stack(columns, axis=1).astype(">u8").view("S24").ravel()


def rank_highest(rows: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Add `rank`: 1, 2, 3... for the `percent` of eligible rows with the highest `score`, else null.

    Ties go to the smaller `_tie`, then to one of the rows. What reaches the driver is bounded by the
    number of segments: some sampled rows and one count for each.
    """
    spark, order = rows.sparkSession, [F.desc("score"), "_tie", "_place"]
    # Places are unique, so that many equal rows still fall into many segments.
    runs = stored(rows.withColumn("_place", F.monotonically_increasing_id()).sortWithinPartitions(*order), "sorted-runs")
    pool = runs.where(eligible)
    count = pool.count()
    wanted = count * percent // 100
    segments = 4 * shuffle_partitions(spark)
    step = max(1, count // (SAMPLES * segments))
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    sampled = pool.select("score", "_tie", "_place", local.alias("_at")).where(F.col("_at") % step == step // 2).drop("_at").toArrow()
    columns = [sampled[c].to_numpy() for c in ("score", "_tie", "_place")]
    splitters = np.sort(sort_keys(*columns))[SAMPLES - 1 :: SAMPLES] if len(sampled) else np.zeros(0, "S24")
    names = pool.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = sort_keys(*(np.asarray(batch.column(names.index(c))) for c in ("score", "_tie", "_place")))
            yield pa.record_batch([*batch.columns, pa.array(np.searchsorted(splitters, keys, side="right"), pa.int32())], names=[*names, "_segment"])

    dealt = pool.mapInArrow(deal, pool.withColumn("_segment", F.lit(0)).schema)
    sizes = {r["_segment"]: r["count"] for r in dealt.groupBy("_segment").count().collect()}
    before = [0, *accumulate(sizes.get(i, 0) for i in range(len(splitters) + 1))]
    reached = bisect_left(before, wanted)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, last = -1, 0
        for batch in batches:
            own = np.asarray(batch.column(len(names)))
            starts = np.flatnonzero(np.diff(own, prepend=segment))
            rank = np.arange(last + 1, last + len(own) + 1)
            for start in starts.tolist():
                rank[start:] = np.arange(before[own[start]] + 1, before[own[start]] + len(own) - start + 1)
            if len(own):
                segment, last = int(own[-1]), int(rank[-1])
            yield pa.record_batch([*batch.columns[:-1], pa.array(rank, pa.int64(), mask=rank > wanted)], names=[*names, "rank"])

    drawn = (dealt.where(F.col("_segment") < reached).repartition("_segment").sortWithinPartitions("_segment", *order)
             .mapInArrow(number, runs.withColumn("rank", F.lit(None).cast("long")).schema))
    others = dealt.where(F.col("_segment") >= reached).drop("_segment").unionByName(runs.where(f"not ({eligible})"))
    return drawn.unionByName(others.withColumn("rank", F.lit(None).cast("long"))).drop("_place")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10000, longest: int = 1,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weight, score and rank of each document; those with a rank are drawn, `percent` of all.

    `documents` needs `doc_id` and `text`, `target` needs `text`. Features are all runs of 1 to
    `longest` words. Only documents of at least `least_words` words can be drawn. Null texts count
    as empty; repeated rows are documents of their own; a null id draws like an empty one and comes
    last among ties. All columns but `text` stay, unless they have the name of a result.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest), buckets)
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(documents, gains, longest).withColumns({
        "score": F.col("weight") + noise, "_tie": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))})
    return rest_unpacked(rank_highest(scored, f"n_words >= {int(least_words)}", percent).drop("_tie"))
