"""Pack tokenized documents into training sequences of a fixed size with little padding.

Documents longer than a sequence are first cut into full windows; what is left of each goes, longest
first, into the open window with the least room that still holds it (best-fit decreasing). A
segment tree over remaining capacities finds that window. Windows that stay far from full are
dissolved at the end: their tokens fill the gaps of the others.

Every task packs the documents it reads, so no row moves between machines, and a lost task is
repeated on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from estatelens.llm.chunks import ChunkCache
from estatelens.llm.storage import text_slices

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>")


class CapacityTree:
    """Counts of open windows by remaining capacity, as a segment tree."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least `need`."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: look further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Windows of item numbers, by best-fit decreasing."""
    tree, windows = CapacityTree(size), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[item])
        if found is None:
            found = size, len(windows)
            windows.append([])
        room, window = found
        windows[window].append(item)
        if room > lengths[item]:
            tree.add(room - lengths[item], window)
    return windows


def fill_gaps(windows: list[list[tuple[int, int, int]]], size: int) -> list[list[tuple[int, int, int]]]:
    """Dissolve the emptiest windows of (item, from, to) into the gaps of the others."""
    windows = sorted(windows, key=lambda w: sum(b - a for _, a, b in w))
    room = [size - sum(b - a for _, a, b in w) for w in windows]
    low, high = 0, len(windows) - 1
    while low < high:
        if not room[high]:
            high -= 1
        elif not windows[low]:
            low += 1
        else:
            item, a, b = windows[low].pop()
            part = min(room[high], b - a)
            windows[high].append((item, a, a + part))
            room[high] -= part
            room[low] += part
            if a + part < b:
                windows[low].append((item, a + part, b))
    return [w for w in windows if w]


@cache
def _tokenizer(path: str) -> ChunkCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    vocabulary = model.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # a space in byte-level vocabularies
    return ChunkCache(lambda texts: [
        np.array(x.ids, "<u4").tobytes() for x in model.encode_batch_fast(texts, add_special_tokens=False)], spaced)


def pack_batches(tokenizer: str, size: int, end_id: int, held_items: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        tails: list[tuple] = []

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, seq, offset = zip(*pieces, strict=True)
            sizes = np.array([len(x) // 4 for x in ids])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            return pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(total, pa.int64()),
                 pa.array(seq, pa.int64()), pa.array(offset, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            windows = best_fit([len(t[2]) // 4 for t in tails], size)
            pieces = []
            for window in fill_gaps([[(i, 0, len(tails[i][2]) // 4) for i in w] for w in windows], size):
                offset = 0
                for item, a, b in window:
                    doc, start, ids, total = tails[item]
                    pieces.append((doc, start + a, ids[4 * a : 4 * b], total, sequence, offset))
                    offset += b - a
                sequence += 1
                if len(pieces) >= 4096:
                    yield table(pieces)
                    pieces = []
            if pieces:
                yield table(pieces)
            tails.clear()

        for batch in batches:
            for a, b in text_slices(batch.column(1), 1 << 20):
                docs = batch.column(0)[a:b].to_pylist()
                texts = [t or "" for t in batch.column(1)[a:b].to_pylist()]
                full = []
                for doc, ids in zip(docs, encode(texts), strict=True):
                    ids += end
                    total = len(ids) // 4
                    cut = total // size * size
                    for start in range(0, cut, size):
                        full.append((doc, start, ids[4 * start : 4 * (start + size)], total, sequence, 0))
                        sequence += 1
                    if cut < total:
                        tails.append((doc, cut, ids[4 * cut :], total))
                if full:
                    yield table(full)
                if len(tails) >= held_items:
                    yield from packed()
        if tails:
            yield from packed()

    return run


def pack(documents: DataFrame, tokenizer: str | None = None, size: int = 1024, end_id: int = 0,
         held_items: int = 32768) -> DataFrame:
    """One row per piece of a document in a sequence of at most `size` tokens.

    `documents` needs `doc_id` and `text`. A null text counts as empty; each document ends with
    `end_id`, so an empty one is one token. `start` is the piece's place in its document, `offset`
    its place in the sequence. Repeated rows and null ids are packed like any other. A task holds
    the ends of at most `held_items` documents at a time. `tokenizer` is the path of a tokenizer
    file that every executor can read; by default byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        pack_batches(tokenizer, size, end_id, held_items), PIECES)
