"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so their tokens fall into groups at the byte offsets where
tokens of both end. Mostly such groups hold one token of each: the two lists of token ends then
agree at a fixed shift between their indexes. Such a stretch is skipped by exponential probing;
where the lists part, the group is resolved locally, and the shift changes by what it holds.

Tokens of a group whose bytes overlap are linked. In how many documents a pair of ids is linked
tells which tokens stand for each other across the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.chunks import ChunkCache
from estatelens.llm.storage import stored, text_slices

#: Bytes of text whose id pairs are counted together; a task's memory grows with it.
BLOCK = 1 << 21
#: Stands before each text, so that its first token starts with a space like all others.
LEAD = "x"

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "_block long, _pair binary, _times binary, _pairs array<long>, _documents array<int>")
TOTALS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for code points from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenSource:
    """One tokenizer: ids of texts with a space before them, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.chunks = ChunkCache(encode, np.array([t.startswith(b" ") for t in tokens]))
        self.lead = len(encode([LEAD])[0])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4", offset=self.lead) for ids in self.chunks([f"{LEAD} {t}" for t in texts])]


@cache
def byte_level_source(path: str) -> TokenSource:
    """A byte-level tokenizer of the `tokenizers` library. Special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model, symbols = Tokenizer.from_file(path), byte_symbols()
    model.encode_special_tokens = True
    vocabulary = model.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
    return TokenSource(lambda texts: [
        np.array(x.ids, "<u4").tobytes() for x in model.encode_batch_fast(texts, add_special_tokens=False)], tokens)


@cache
def piece_source(path: str) -> TokenSource:
    """A `sentencepiece` model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    def encode(texts: list[str]) -> list[bytes]:
        # Only texts without a space of their own need the model's.
        led = [LEAD + t if t.startswith(" ") else t for t in texts]
        return [np.array(ids[len(new) > len(t) :], "<u4").tobytes()
                for t, new, ids in zip(texts, led, model.encode(led, num_threads=1), strict=True)]

    return TokenSource(encode, tokens)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values, ascending, and how often each occurs."""
    values = np.sort(values)
    last = np.flatnonzero(np.append(values[1:] != values[:-1], len(values) > 0))
    return values[last], np.diff(last, prepend=-1)


def group_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either list lie before each common end. Both lists end alike."""
    raw_a, raw_b = ends_a.astype("<u4").tobytes(), ends_b.astype("<u4").tobytes()
    a, b = ends_a.tolist(), ends_b.tolist()
    firsts, shifts, runs, i, j, size = [], [], [], 0, 0, len(a)
    while i < size:
        # An irregular group: the list that lies behind catches up, which changes the shift.
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        # Twice as far each time while the lists agree at this shift, then back by halves.
        run = 1
        while (part := raw_a[4 * (i + run) : 4 * (i + 2 * run)]) and part == raw_b[4 * (j + run) : 4 * (j + 2 * run)]:
            run += len(part) // 4
        step = run
        while step := step // 2:
            part = raw_a[4 * (i + run) : 4 * (i + run + step)]
            if part and part == raw_b[4 * (j + run) : 4 * (j + run + step)]:
                run += len(part) // 4
        firsts.append(i)
        shifts.append(j - i)
        runs.append(run)
        i, j = i + run, j + run
    runs = np.array(runs, np.int64)
    before = np.cumsum(runs) - runs
    cuts = np.repeat(np.array(firsts, np.int64) - before, runs) + np.arange(1, runs.sum() + 1)
    return cuts, cuts + np.repeat(np.array(shifts, np.int64), runs)


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """One number for each two tokens whose bytes overlap: the first id in the upper 32 bits.

    Between two neighbouring ends, of whichever list, lies one piece of one token of each.
    """
    ends, _ = distinct(np.concatenate((ends_a, ends_b)))
    a, b = ids_a[np.searchsorted(ends_a, ends)], ids_b[np.searchsorted(ends_b, ends)]
    return a.astype(np.int64) << 32 | b


def group_names(size_a: int, size_b: int) -> list[str]:
    """Each id with what follows it: inside a group and at its end, of the first list, then of the second."""
    return [f"{i}{mark}" for size, last in ((size_a, "|"), (size_b, ";")) for mark in (",", last) for i in range(size)]


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, names: list[str], second: int) -> str:
    """Groups as `a1,a2|b1;a3|b2`, from `group_names`."""
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
    # A token comes after all tokens of earlier groups, and one of the second list after its own group's first ones.
    place_a = np.arange(len(ids_a)) + np.append(0, cuts_b)[np.cumsum(last_a) - last_a]
    place_b = np.arange(len(ids_b)) + cuts_a[np.cumsum(last_b) - last_b]
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[place_a] = ids_a + last_a * (second // 2)
    order[place_b] = ids_b + last_b * ((len(names) - second) // 2) + second
    return "".join(map(names.__getitem__, order.tolist()))[:-1]


def align_batches(first: Callable[[], TokenSource], second: Callable[[], TokenSource]):
    """Aligned tokens of (doc_id, text). A block's distinct pairs stand in its first row."""

    def one(text: str, a: np.ndarray, b: np.ndarray, source_a: TokenSource, source_b: TokenSource, names: list[str]):
        data = b" " + text.encode()
        if not text or any(b"".join(map(s.tokens.__getitem__, ids.tolist())) != data for s, ids in ((source_a, a), (source_b, b))):
            return (0, 0, 0, 0, ""), np.zeros(0, np.int64)
        ends_a, ends_b = np.cumsum(source_a.sizes[a]), np.cumsum(source_b.sizes[b])
        cuts_a, cuts_b = group_cuts(ends_a, ends_b)
        pairs = linked_pairs(a, b, ends_a, ends_b)
        groups = write_groups(a, b, cuts_a, cuts_b, names, 2 * len(source_a.tokens))
        return (len(a), len(b), len(cuts_a), len(pairs), groups), pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_a, source_b = first(), second()
        names = group_names(len(source_a.tokens), len(source_b.tokens))
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, stop in text_slices(batch.column(1), BLOCK):
                rows, found = [], []
                for a, b in text_slices(batch.column(1)[start:stop], 1 << 19):
                    texts = [t or "" for t in batch.column(1)[start + a : start + b].to_pylist()]
                    for text, x, y in zip(texts, source_a(texts), source_b(texts), strict=True):
                        row, pairs = one(text, x, y, source_a, source_b, names)
                        rows.append(row)
                        found.append(distinct(pairs))
                known, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
                cuts = np.cumsum([len(p) for p, _ in found])[:-1]
                places = [p.astype("<i4").tobytes() for p in np.split(place, cuts)]
                rest = [None] * (len(rows) - 1)
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch(
                    [batch.column(0)[start:stop], *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string()),
                     pa.array([block] * len(rows), pa.int64()), pa.array(places, pa.binary()),
                     pa.array([n.astype("<i4").tobytes() for _, n in found], pa.binary()),
                     pa.array([known, *rest], pa.list_(pa.int64())),
                     pa.array([np.bincount(place, minlength=len(known)).astype(np.int32), *rest], pa.list_(pa.int32()))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "_block", "_pair", "_times", "_pairs", "_documents"])
                block += 1

    return run


def total_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links, for one block of documents."""
    size = counts.num_rows
    count, best = np.zeros(size, np.int64), np.zeros(size, bool)
    at = counts["_at"].to_numpy()
    count[at], best[at] = counts["_count"].to_numpy(), counts["_best"].to_numpy()
    n_best, count_sum = [], []
    for pair, times in zip(rows["_pair"].to_pylist(), rows["_times"].to_pylist(), strict=True):
        place, times = np.frombuffer(pair, "<i4"), np.frombuffer(times, "<i4").astype(np.int64)
        n_best.append(int(times[best[place]].sum()))
        count_sum.append(int(times @ count[place]))
    return pa.table({
        **{c: rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
        "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()), "groups_sha256": rows["groups_sha256"]})


def align(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each document's tokens by both tokenizers, in groups `a1,a2|b1;a3|b2` of ids.

    `documents` needs `doc_id` and `text`; other columns are not returned. Rows that repeat, also
    with the same or a null id, are separate documents. A text that is null, empty, or not made of
    exactly the tokens' bytes has no tokens. `byte_level` and `pieces` are tokenizer files that every
    executor can read, by default byte_bpe_50k.json and piece_bpe_32k.model in $TOKENIZER_DIR.
    Columns that begin with an underscore serve `link_totals`.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        align_batches(lambda: byte_level_source(byte_level), lambda: piece_source(pieces)), ALIGNED)


def link_totals(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in the whole corpus, and a hash of its groups.

    A pair's count is the number of documents that hold it linked. `n_best` counts the links whose
    count is the highest of their first id's, `count_sum` adds up the counts of all links.

    Pairs are counted per block of documents before they move, and only a block's distinct pairs
    fetch their corpus-wide counts, so neither grows with the number of links.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    seen = rows.where("_pairs is not null").select("_block", F.posexplode(F.arrays_zip("_pairs", "_documents")).alias("_at", "_p")).select(
        "_block", "_at", F.col("_p._pairs").alias("_id_pair"), F.col("_p._documents").alias("_n"))
    counts = stored(seen.groupBy("_id_pair").agg(F.sum("_n").alias("_count")).withColumn(
        "_first", F.shiftright("_id_pair", 32)), "pair-counts")
    # At most one row for each id of the vocabulary.
    highest = F.broadcast(counts.groupBy("_first").agg(F.max("_count").alias("_highest")))
    known = counts.join(highest, "_first").select("_id_pair", "_count", (F.col("_count") == F.col("_highest")).alias("_best"))
    looked_up = seen.join(known, "_id_pair").select(F.col("_block").alias("_of"), "_at", "_count", "_best")
    return rows.drop("_pairs", "_documents").groupBy("_block").cogroup(looked_up.groupBy("_of")).applyInArrow(total_block, TOTALS)
