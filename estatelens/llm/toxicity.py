"""Score texts for toxicity with a sparse logistic regression over words and word pairs.

Features are hashed words, neighbouring pairs, and pairs with one or two words skipped between.
Languages that inflect spell one insult in many ways, so the beginnings of words count as well.
Training follows the regularised leader (FTRL-proximal): every feature has its own learning rate,
which falls with the gradients it has seen, and stays exactly zero until its evidence outweighs the
L1 penalty. Few features are left, so the weights that travel to the executors are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, text_slices
from estatelens.llm.words import WordNumbers, split_words

#: How many words lie between the two words of a pair, at most.
SKIPS = 2
#: Lengths, in characters, at which the beginning of a longer word is a feature.
STEMS = (4, 5, 6, 7, 8)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def stems(word: bytes) -> tuple[int, ...]:
    """Hashes of the beginnings of a word."""
    chars = word.decode()
    return tuple(xxhash.xxh3_64_intdigest(chars[:n], 1) for n in STEMS if n < len(chars))


class Features:
    """Distinct 64-bit feature hashes of a text, ascending."""

    def __init__(self):
        self.numbers, self.stems = WordNumbers(xxhash.xxh3_64_intdigest), WordNumbers(stems)

    def __call__(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        single = np.fromiter(map(self.numbers.__getitem__, words), np.uint64, len(words))
        begun = set().union(*map(self.stems.__getitem__, set(words)))
        found = [single, np.fromiter(begun, np.uint64, len(begun))]
        for gap in range(1, SKIPS + 2):
            pair = (single[:-gap] * FACTOR + np.uint64(gap)) * FACTOR ^ single[gap:]
            found.append(pair ^ (pair >> np.uint64(29)))
        return np.unique(np.concatenate(found))


@dataclass
class Model:
    """The features with a weight, ascending, their weights, and the log-odds of an empty text."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float
    likely: np.ndarray = field(init=False)

    def __post_init__(self):
        # Most features have no weight: their low bits tell without a search.
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.hashes & np.uint64(0xFFFF)] = True

    def score(self, found: np.ndarray) -> float:
        total = self.bias
        found = found[self.likely[found & np.uint64(0xFFFF)]]
        if len(found):
            place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            total += float(self.weights[place[self.hashes[place] == found]].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(texts: list[str], labels: list[int], epochs: int = 5, rate: float = 1.0, smooth: float = 1.0,
          sparsity: float = 8.0, ridge: float = 0.1, seed: int = 1) -> Model:
    """Fit weights one document at a time, over `epochs` shuffled passes.

    `rate` and `smooth` set each feature's learning rate, `sparsity` is the L1 and `ridge` the L2 penalty.
    """
    features = Features()
    rows = [features(t) for t in texts]
    known, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *rows]), return_inverse=True)
    rows = np.split(place, np.cumsum([len(r) for r in rows]))[:-1]
    # The last place is the bias, which no penalty holds back.
    pull, seen = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    penalty = np.full(len(known) + 1, sparsity)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        beyond = np.maximum(np.abs(z) - penalty[at], 0)
        return -np.sign(z) * beyond / ((smooth + np.sqrt(seen[at])) / rate + ridge)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at = np.append(rows[i], len(known))
            own = weights(at)
            off = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - labels[i]
            squares = seen[at]
            pull[at] += off - (np.sqrt(squares + off * off) - np.sqrt(squares)) / rate * own
            seen[at] = squares + off * off
    final = weights(slice(None))
    kept = np.flatnonzero(final[:-1])
    return Model(known[kept], final[kept], float(final[-1]))


def fit(documents: DataFrame, labels: DataFrame, sample: int = 5000) -> Model:
    """Train on at most `sample` rows of `labels` (doc_id, label 0 or 1), chosen by hashed id.

    Rows with a null label or id, or without a document, are left out; of documents with the same
    id, one is used. Null texts count as empty. Without any usable row every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max(F.col("label").cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((d, t or "", y) for b in batches for d, t, y in zip(*(c.to_pylist() for c in b.columns), strict=True))
        if found:
            model = train([t for _, t, _ in found], [y for *_, y in found])
            yield pa.record_batch([pa.array([model.hashes.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])],
                                  names=["hashes", "weights", "bias"])

    got = rows.repartition(1).mapInArrow(learn, "hashes binary, weights binary, bias double").collect()
    if not got:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return Model(np.frombuffer(got[0]["hashes"], np.uint64), np.frombuffer(got[0]["weights"]), got[0]["bias"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add `score`, the chance of label 1, to `documents`. Null texts score like empty ones.

    All other columns and repeated rows stay; a `score` column of `documents` is replaced.
    """
    packed = rest_packed(documents, ["text"], ["score"])
    shared = documents.sparkSession.sparkContext.broadcast((model.hashes, model.weights, model.bias))
    schema = packed.withColumn("score", F.lit(0.0)).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, features = Model(*shared.value), Features()
        for batch in batches:
            for a, b in text_slices(batch.column(0), 1 << 22):
                part = batch.slice(a, b - a)
                scores = [own.score(features(t)) for t in part.column(0).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(scores, pa.float64())], names=names)

    return rest_unpacked(packed.mapInArrow(run, schema))
