"""Score text quality with supervised subword embeddings.

Words and character n-grams are hashed to learned vectors; a document is the mean of its vectors,
and a softmax layer over that mean gives the label. Training is stochastic gradient descent in
numpy over a bounded sample of labelled rows, in one task. As the layer is linear, each vector's
share of the answer is a single number, so scoring looks up one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, text_slices

BITS = 17
GRAMS = (1, 2, 3, 4)
FACTOR = np.uint32(0x9E3779B1)


def features(text: str) -> np.ndarray:
    """Bucket numbers of all character n-grams, words, and neighbouring words of a text."""
    if not text:
        return np.zeros(0, np.int32)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    h, out = np.zeros(len(chars), np.uint32), []
    for n in range(1, max(GRAMS) + 1):
        if len(chars) < n:
            break
        h = h[: len(chars) - n + 1] * FACTOR + chars[n - 1 :] + np.uint32(n)
        if n in GRAMS:
            out.append(h)
    visible = np.concatenate(([False], chars > 32, [False]))
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        begin = np.zeros(len(chars), np.int64)
        begin[starts] = starts
        place = (np.arange(len(chars)) - np.maximum.accumulate(begin)).astype(np.uint32)
        mixed = (chars * FACTOR ^ (chars >> np.uint32(3))) * (2 * place + np.uint32(0x85EBCA6B))
        sums = np.zeros(len(chars) + 1, np.uint32)
        np.cumsum(mixed, out=sums[1:], dtype=np.uint32)
        words = sums[ends] - sums[starts]
        # A word that follows itself says more than which word it is.
        pairs = np.where(words[1:] == words[:-1], np.uint32(1), words[1:] * FACTOR ^ words[:-1])
        out += [words, pairs]
    return np.concatenate([((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS) for x in out]).astype(np.int32)


@dataclass
class Model:
    """What each bucket adds to the log-odds of label 1, and the log-odds of an empty text."""

    shares: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        total, count = 0.0, 0
        for at in range(0, len(text), 1 << 20):
            found = self.shares[features(text[at : at + (1 << 20)])]
            total, count = total + float(found.sum(dtype=np.float64)), count + len(found)
        return float(1 / (1 + np.exp(-(self.bias + total / max(count, 1)))))


def train(texts: list[str], labels: list[int], size: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> Model:
    """Fit vectors and softmax layer by stochastic gradient descent, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    layer[1], layer[0] = 0.5, -0.5
    rows = []
    for text in texts:
        bucket, count = np.unique(features(text), return_counts=True)
        rows.append((bucket.astype(np.int32), (count / max(1, count.sum())).astype(np.float32)))
    steps = epochs * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = rng.permutation(len(rows))
        i = order[step % len(rows)]
        bucket, weight = rows[i]
        own = vectors[bucket]
        mean = weight @ own
        odds = np.exp((z := layer @ mean + bias) - z.max())
        off = odds / odds.sum()
        off[labels[i]] -= 1
        speed = rate * (1 - step / steps)
        back = off @ layer
        layer -= speed * np.outer(off, mean)
        bias -= 0.1 * speed * off
        # Vectors move by their share of the mean, scaled up: each share is tiny.
        vectors[bucket] = own - speed * np.outer(weight * min(len(weight), 400), back)
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> Model:
    """Train on at most `sample` rows of `labels` (doc_id, label 0 or 1), chosen by hashed id.

    Rows with a null label or id, or without a document, are left out. Null texts count as empty.
    Without any usable row every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((d, t or "", y) for b in batches for d, t, y in zip(*(c.to_pylist() for c in b.columns), strict=True))
        if found:
            model = train([t for _, t, _ in found], [y for *_, y in found])
            yield pa.record_batch([pa.array([model.shares.tobytes()]), pa.array([model.bias])], names=["shares", "bias"])

    # Only the sampled rows move to one task; with coalesce(1) it would read all documents.
    got = rows.repartition(1).mapInArrow(learn, "shares binary, bias double").collect()
    if not got:
        return Model(np.zeros(1 << BITS, np.float32), 0.0)
    return Model(np.frombuffer(got[0]["shares"], np.float32), got[0]["bias"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add `score`, the chance of label 1, to `documents`. Null texts score like empty ones."""
    packed = rest_packed(documents, ["text"], ["score"])
    shared = documents.sparkSession.sparkContext.broadcast((model.shares, model.bias))
    schema = packed.withColumn("score", F.lit(0.0)).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            for a, b in text_slices(batch.column(0), 1 << 22):
                part = batch.slice(a, b - a)
                scores = [own.score(t or "") for t in part.column(0).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(scores, pa.float64())], names=names)

    return rest_unpacked(packed.mapInArrow(run, schema))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
