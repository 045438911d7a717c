"""Fingerprint texts by the phrases a Lempel-Ziv parser finds in them.

A text is parsed from left to right into the shortest phrases not seen in it before. Texts that
compress well together share many phrases. A fingerprint keeps the smallest hashes of the phrase
set (a bottom-k min-hash signature), and the likeness of two fingerprints estimates the share of
phrases that both texts have (Jaccard similarity).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, text_slices

HASHES = 128
BASE = 0x9E3779B97F4A7C15 | 1


def phrase_ends(text: str) -> list[int]:
    """Where each phrase ends. A phrase is the shortest piece that isn't a phrase yet."""
    seen: set[str] = set()
    add, ends, phrase = seen.add, [], ""
    for end, char in enumerate(text, 1):
        phrase += char
        if phrase not in seen:
            add(phrase)
            ends.append(end)
            phrase = ""
    return ends


class PhraseHasher:
    """Hash the phrases of a text from prefix sums of its characters, modulo 2^64."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, text: str, ends: np.ndarray) -> np.ndarray:
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        if len(self.powers) < len(chars):
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 2**64))):
                table = np.full(max(len(chars), 1 << 17), np.uint64(base))
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        chars = (chars + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        chars ^= chars >> np.uint64(32)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars * self.powers[: len(chars)], dtype=np.uint64)))
        starts = np.concatenate(([0], ends[:-1]))
        h = (sums[ends] - sums[starts]) * self.inverses[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return (h ^ (h >> np.uint64(32))).astype(np.uint32)


def fingerprint(text: str, hasher: PhraseHasher) -> str:
    """The smallest 32-bit hashes of the text's phrases, ascending, 8 hex digits each."""
    if not text:
        return ""
    hashes = np.unique(hasher(text, np.array(phrase_ends(text))))[:HASHES]
    return hashes.astype(">u4").tobytes().hex()


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint for each text column: `columns` maps text columns to new names.

    Null and empty texts have the empty fingerprint. Other columns and repeated rows stay.
    """
    packed = rest_packed(texts, list(columns), list(columns.values()))
    schema = packed.withColumns({name: F.lit("") for name in columns.values()}).schema
    names, count = schema.names, len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PhraseHasher()
        for batch in batches:
            for a, b in text_slices(batch.column(0), 1 << 20):
                part = batch.slice(a, b - a)
                new = [pa.array([fingerprint(t or "", hasher) for t in part.column(i).to_pylist()], pa.string())
                       for i in range(count)]
                yield pa.record_batch([*part.columns, *new], names=names)

    return rest_unpacked(packed.mapInArrow(run, schema))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common phrases of two fingerprint columns: 0 to 1, 1 if both are empty.

    Of the smallest hashes of both together, it counts those that both have.
    """
    def split(c: str) -> Column:
        return F.regexp_extract_all(F.col(c), F.lit("[0-9a-f]{8}"), F.lit(0))

    # Steps over a one-element array, so that each list is made once.
    lists = F.array(F.struct(split(a).alias("a"), split(b).alias("b")))
    least = F.transform(lists, lambda p: F.struct(
        p["a"], p["b"], F.slice(F.sort_array(F.array_union(p["a"], p["b"])), 1, HASHES).alias("both")))
    share = F.transform(least, lambda p: F.size(
        F.array_intersect(F.array_intersect(p["both"], p["a"]), p["b"])) / F.size(p["both"]))
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.coalesce(share[0], F.lit(0.0)))
