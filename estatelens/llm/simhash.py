"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is 1 if it is set in more than half of the hashes of a text's word
shingles. Documents whose fingerprints differ in at most `max_distance` bits are linked, and every
connected group gets one id.

Distances are never taken between all pairs. Distinct fingerprints are dealt out by their bit
blocks: of `max_distance` + 2 blocks, two fingerprints that are linked share at least two. Within
the fingerprints that share two blocks, a table of Hamming distances to many reference
fingerprints (pivots) discards pairs: by the triangle inequality no distance to a pivot can differ
by more than the pair's own distance. Survivors are compared bit by bit.

Where very many fingerprints share two blocks, as large groups of near copies do, comparing them
would grow with the square of the group. Such crowded blocks are thinned out first: fingerprints
that are one bit apart from a common value are linked through that value. At most 65 fingerprints
share one, so no group is unbounded, and no link is lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.components import connected
from estatelens.llm.storage import rest_packed, rest_unpacked, stored, text_slices

SEED = 42
SPACES = b" \t\n\v\f\r"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 48, dtype=np.uint64)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of one text: A-Z lower-cased, words split at ASCII white space, repeats counted."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(t) + 1 for t in tokens])
        starts = np.concatenate(([0], ends[:-1]))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED)
                  for a, b in zip(starts[: 1 - words or None].tolist(), (ends[words - 1 :] - 1).tolist(), strict=True)]
    table = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(table[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for a, b in text_slices(batch.column(at), 1 << 22):
                part = batch.slice(a, b - a)
                values = np.array([fingerprint(t, words) for t in part.column(at).to_pylist()], np.uint64)
                columns = [c for i, c in enumerate(part.columns) if i != at]
                names = [n for n in batch.schema.names if n != "text"]
                yield pa.record_batch([*columns, pa.array(values.view(np.int64))], names=[*names, "_print"])

    return run


def near_pairs(values: np.ndarray, max_distance: int, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within `max_distance` bits of each other, found through pivot distances."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    values, table = values[order], table[order]
    left, right = [], []
    for a in range(0, len(values), rows):
        # Sorted by the first pivot's distance: only a band of rows can be close enough.
        stop = np.searchsorted(table[:, 0], table[min(a + rows, len(values)) - 1, 0] + max_distance, side="right")
        i, j = np.nonzero(np.abs(table[a : a + rows, None, 0] - table[None, a:stop, 0]) <= max_distance)
        keep = j > i
        i, j = i[keep] + a, j[keep] + a
        for pivot in range(1, len(PIVOTS)):
            keep = np.abs(table[i, pivot] - table[j, pivot]) <= max_distance
            i, j = i[keep], j[keep]
            if len(i) < 64:
                break
        keep = np.bitwise_count(values[i] ^ values[j]) <= max_distance
        left.append(order[i[keep]])
        right.append(order[j[keep]])
    return np.concatenate(left), np.concatenate(right)


def group_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of `size` items is connected to by the pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def link_batches(max_distance: int):
    """Link the (_print, _block) rows of a block that near pairs connect, each group to one member.

    Each block's rows lie side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(values: np.ndarray) -> pa.RecordBatch:
            i, j = near_pairs(values.view(np.uint64), max_distance)
            root = group_roots(len(values), i, j)
            hung = np.flatnonzero(root != np.arange(len(values)))
            return pa.record_batch([pa.array(values[hung]), pa.array(values[root[hung]])], names=["a", "b"])

        held, block = [], None
        for batch in batches:
            blocks, values = (np.asarray(batch.column(i)) for i in (1, 0))
            for part in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
                if not len(part):
                    continue
                if blocks[part[0]] != block and held:
                    if sum(map(len, held)) > 1:
                        yield links(np.concatenate(held))
                    held = []
                block = blocks[part[0]]
                held.append(values[part])
        if sum(map(len, held)) > 1:
            yield links(np.concatenate(held))

    return run


def _block_keys(max_distance: int) -> list:
    """Hashes of every two of the bit blocks; linked fingerprints share at least one."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in itertools.pairwise(edges)]
    both = [np.array([x | y], np.uint64).view(np.int64)[0] for x, y in itertools.combinations(masks, 2)]
    return [F.xxhash64(F.lit(i), F.col("_print").bitwiseAND(F.lit(int(m)))) for i, m in enumerate(both)]


def near_links(prints: DataFrame, max_distance: int, crowd: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `_print` within `max_distance` bits."""
    keyed = stored(prints.select("_print", F.explode(F.array(*_block_keys(max_distance))).alias("_block")), "print-blocks")
    sizes = keyed.groupBy("_block").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    sized = stored(keyed.join(sizes, "_block"), "shared-blocks")
    few = (sized.where(F.col("_size") <= crowd).select("_print", "_block").repartition("_block")
           .sortWithinPartitions("_block").mapInArrow(link_batches(max_distance), "a long, b long"))
    # Two values at most two bits apart meet in a value that is at most one bit from either.
    steps = (max_distance + 1) // 2
    flips = [0]
    for n in range(1, steps + 1):
        flips += [sum(1 << b for b in bits) for bits in itertools.combinations(range(64), n)]
    flips = np.array(flips, np.uint64).view(np.int64).tolist()
    crowded = sized.where(F.col("_size") > crowd).select("_print").distinct()
    around = crowded.select("_print", F.explode(F.transform(
        F.lit(flips), lambda m: F.col("_print").bitwiseXOR(m))).alias("_near"))
    meeting = around.groupBy("_near").agg(F.collect_list("_print").alias("_all")).where(F.size("_all") > 1)
    if max_distance % 2:
        meeting = meeting.select(F.explode(F.expr(
            f"filter(flatten(transform(_all, a -> transform(_all, b -> struct(a, b)))), p -> p.a < p.b and bit_count(p.a ^ p.b) <= {max_distance})")
        ).alias("p")).select("p.a", "p.b")
    else:
        meeting = meeting.select(F.array_min("_all").alias("a"), F.explode("_all").alias("b")).where("a != b")
    return few.unionByName(meeting).distinct()


def near_duplicates(documents: DataFrame, words: int = 3, max_distance: int = 2, crowd: int = 2048) -> DataFrame:
    """Replace `text` in `documents` by `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest `doc_id` that links lead to, the document's own included; null
    ids count only where a group has no other. Texts that are null or have no word have the
    fingerprint zero and are linked like any other. Texts of at most `words` words count as one
    shingle. Blocks of more than `crowd` fingerprints are linked through common neighbours.
    """
    packed = rest_packed(documents, ["doc_id", "text"], ["fingerprint", "component_id"])
    schema = packed.drop("text").withColumn("_print", F.lit(0).cast("long")).schema
    printed = stored(packed.mapInArrow(fingerprints(words), schema), "fingerprints")
    prints = printed.groupBy("_print").agg(F.min("doc_id").alias("_least"))
    groups = connected(near_links(prints.select("_print"), max_distance, crowd))
    linked = prints.join(groups, prints["_print"] == groups["node"]).select("_print", "_least", "root")
    least = linked.groupBy("root").agg(F.min("_least").alias("_least"))
    ids = (linked.select("_print", "root").join(least, "root").select("_print", "_least")
           .unionByName(prints.join(groups, prints["_print"] == groups["node"], "left_anti")))
    return rest_unpacked(printed.join(ids, "_print").select(
        *packed.drop("text").columns, F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"),
        F.col("_least").alias("component_id")))
