"""Exact top-k search by inner product over integer vectors.

Every candidate is scored. Candidates are held in blocks as postings: for each component, the
candidates' weights. A block's score array takes in one component after the other: each query that
has the component scatters its weight times the postings. The best of each block are selected by
partitioning, and the blocks' selections are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import stored

BLOCKS = "_block long, ids binary, weights binary, width int"


def quantised(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """(vec_id, weights) with floor(scale * x) for each component; unusable vectors are left out."""
    usable = ("vec_id is not null and embedding is not null and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        "embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("weights"))


def block_batches(rows: int):
    """Rows of whole blocks: ids and weights of up to `rows` vectors of the same width each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, weights = zip(*held.pop(width), strict=True)
            return pa.record_batch(
                [pa.array([ids[0]], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([np.array(weights, np.int64).tobytes()]), pa.array([width], pa.int32())],
                names=["_block", "ids", "weights", "width"])

        for batch in batches:
            for id_, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(len(weights), []).append((id_, weights))
                if len(held[len(weights)]) == rows:
                    yield block(len(weights))
        for width in list(held):
            yield block(width)

    return run


def _scores(queries: np.ndarray, postings: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products, term at a time: `postings` has a row of candidate weights per component.

    Scores beyond 64 bits count as the largest or smallest number of 64 bits.
    """
    largest = float(np.abs(postings.astype(float)).max(initial=0)) * len(postings)
    narrow = {}
    for query in queries:
        bound = float(np.abs(query.astype(float)).max(initial=0)) * largest
        kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**62 else object
        if kind not in narrow:
            narrow = {kind: postings.astype(kind)}
        row, weights = np.zeros(postings.shape[1], kind), query.astype(kind)
        for term in np.flatnonzero(query):
            row += weights[term] * narrow[kind][term]
        yield np.clip(row, -(2**63), 2**63 - 1).astype(np.int64) if kind is object else row


def best_batches(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, qi, qw, ci, cw, width in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, ids = np.frombuffer(qi, np.int64), np.frombuffer(ci, np.int64)
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                postings = np.ascontiguousarray(np.frombuffer(cw, np.int64).reshape(len(ids), width)[order].T)
                scores = _scores(np.frombuffer(qw, np.int64).reshape(len(query_ids), width), postings)
                out = []
                for number, (query, row) in enumerate(zip(query_ids, scores, strict=True), first):
                    other = np.flatnonzero(ids != query)
                    mine = row[other]
                    if len(mine) > k:
                        least = np.partition(mine, len(mine) - k)[len(mine) - k]
                        above, equal = np.flatnonzero(mine > least), np.flatnonzero(mine == least)
                        # Ids ascend, so the first of equal scores have the smaller ids.
                        other = other[np.concatenate((above, equal[: k - len(above)]))]
                    out.append((np.full(len(other), number), np.full(len(other), query), ids[other], row[other].astype(np.int64)))
                columns = [np.concatenate(c) for c in zip(*out, strict=True)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["_row", "query_id", "vec_id", "score"])

    return run


def block_pairs(asked: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each block of queries with each block of candidates of the same width.

    Most vectors have one width, so candidate blocks are dealt over buckets and query blocks are
    repeated for each; by width alone, one task would make all pairs.
    """
    buckets = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.withColumn("_bucket", F.pmod(F.xxhash64("_block"), F.lit(buckets))).repartition(buckets, "width", "_bucket")
    repeated = asked.join(F.broadcast(dealt.select("width", "_bucket").distinct()), "width")
    return repeated.join(dealt, ["width", "_bucket"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, query_rows: int = 1024,
          candidate_rows: int = 8192) -> DataFrame:
    """The `k` candidates with the highest inner product for each query, ties to the smaller id.

    Both frames have `vec_id` and `embedding`. A query is never its own result: candidates with its
    id are left out. Vectors that are null or hold null or non-finite components take no part, and
    vectors of different length don't meet. Rows that repeat an id are candidates of their own, and
    queries with `k` results of their own. Fewer than `k` rows come back where there are fewer
    candidates. Candidates move once and query blocks once for each bucket of candidates.
    """
    blocks = stored(quantised(candidates).mapInArrow(block_batches(candidate_rows), BLOCKS), "candidate-blocks")
    # Room for the rows of each block, so that every query row has a number.
    first = F.monotonically_increasing_id() * query_rows
    asked = stored(quantised(queries).mapInArrow(block_batches(query_rows), BLOCKS).withColumn("_first", first), "query-blocks")
    asked = asked.select("_first", F.col("ids").alias("_ids"), F.col("weights").alias("_weights"), "width")
    pairs = block_pairs(asked, blocks).select("_first", "_ids", "_weights", "ids", "weights", "width")
    found = pairs.mapInArrow(best_batches(k), "_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
