"""Remove passages that occur more than once anywhere in a corpus.

Every string of `length` bytes that also starts at another position, in the same text or in any
other, is repeated; all bytes that repeated strings cover are removed.

Comparing everything with everything is avoided in three steps.

1. Each text is cut into *segments*: neighbouring string starts that share the same anchor, the
   smallest k-gram hash within the string. Equal strings have equal anchors, so only segments
   with the same anchor can hold equal strings. Anchors are counted with partial aggregation;
   an anchor that occurs once is dropped, and a segment whose whole content occurs elsewhere is
   repeated throughout. Copies that are read together are recognized there and then, so those of a
   very common passage don't have to meet in one task.
2. One copy of each distinct segment under the remaining anchors goes to an index: a run-length
   compressed Burrows-Wheeler transform with samples at the ends of its runs. Common prefix
   lengths are computed at run ends only; the matching statistics between them follow by
   streaming over the text, one less with each position. Matches of `length` or more are marked.
3. An anchor with more distinct segments than an index block holds is split: its segments are cut
   into shorter ones that share a longer common core, and these go through the same steps again.
   A segment of a single string is decided by its count, so the splitting ends.

Strings are compared by 64-bit hashes under equal 64-bit anchors, and by content in the index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, stored, text_slices

GRAM = 32
SYMBOL_BITS = 9
INDEX_BITS = 21
MASK = (1 << INDEX_BITS) - 1
#: Symbols in one index; a task needs some 150 bytes of memory for each.
CAPACITY = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
PLACE_BITS = 21
SPLIT = 4

SEGMENTS = "_id long, _text long, _start long, _count int, _anchor int, _core long, _whole long, _again boolean"
MARKS = "_id long, _text long, _start long, _count int"
MARK = ["_id", "_text", "_start", "_count"]
PLACE = [*MARK, "_anchor"]


def _codes() -> np.ndarray:
    """A fixed 64-bit number for each byte value."""
    x = (np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) | np.uint64(1)


CODES = _codes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the `GRAM` bytes that start at each position, by doubling the length."""
    h, step, factor = CODES[data], 1, BASE
    while step < GRAM:
        h = h[:-step] * np.uint64(factor) + h[step:]
        factor, step = factor * factor % 2**64, 2 * step
    return _mixed(h)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the `width` values that start at each position."""
    out, step = values, 1
    while 2 * step <= width:
        out, step = np.minimum(out[:-step], out[step:]), 2 * step
    rest = width - step
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


class SpanHash:
    """Hashes of any spans of one buffer, from prefix sums of powers modulo 2^64."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) < len(data):
            size = max(len(data), 1 << 20)
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 2**64))):
                table = np.full(size, np.uint64(base))
                table[0] = 1
                setattr(SpanHash, name, np.cumprod(table, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * self.powers[: len(data)], out=self.sums[1:], dtype=np.uint64)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def find_segments(data: np.ndarray, ends: np.ndarray, length: int):
    """Segments of the texts that lie in `data` one after the other, each up to its `ends`.

    Returns the first string start, the number of starts, the distance from the first start to the
    anchor, and hashes of anchor and content. Which
    position is the anchor depends on the string's bytes alone, so copies agree on it anywhere.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    grams = gram_hashes(data)
    place = np.uint64(PLACE_BITS)
    keyed = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    anchor = window_minimum(keyed, length - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)
    anchor = anchor.astype(np.int64)
    begins = np.concatenate(([0], ends[:-1]))
    inside = np.zeros(len(anchor) + 1, np.int32)
    long_enough = ends - begins >= length
    np.add.at(inside, begins[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    new[begins[long_enough]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(anchor)))
    first, count = first[valid[first]], count[valid[first]]
    whole = SpanHash(data)(first, first + count + length - 1)
    anchor = anchor[first]
    return first, count, anchor - first, grams[anchor].view(np.int64), whole.view(np.int64)


def seen_again(core: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which of the given segments have an equal one among them."""
    order = np.lexsort((whole, core))
    core, whole = core[order], whole[order]
    same = (core[1:] == core[:-1]) & (whole[1:] == whole[:-1])
    again = np.zeros(len(order), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again


def segment_batches(length: int, piece: int = 1 << 20):
    """Segments of batches of (_id, _text, text). Long texts go piece by piece, with overlap."""

    def emit(ids, keys, starts, data, ends):
        first, count, anchor, core, whole = find_segments(data, ends, length)
        row = np.searchsorted(ends, first, side="right")
        begins = np.concatenate(([0], ends[:-1]))
        return pa.record_batch(
            [pa.array(ids[row]), pa.array(keys[row]), pa.array(starts[row] + first - begins[row]),
             pa.array(count.astype(np.int32)), pa.array(anchor.astype(np.int32)), pa.array(core), pa.array(whole),
             pa.array(seen_again(core, whole))],
            names=["_id", "_text", "_start", "_count", "_anchor", "_core", "_whole", "_again"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (np.asarray(batch.column(i)) for i in (0, 1))
            for a, b in text_slices(batch.column(2), piece):
                texts = [x.encode() for x in batch.column(2)[a:b].to_pylist()]
                if b - a == 1 and len(texts[0]) > piece:
                    one = np.frombuffer(texts[0], np.uint8)
                    for s in range(0, len(one) - length + 1, piece):
                        part = one[s : s + piece + length - 1]
                        yield emit(ids[a:b], keys[a:b], np.array([s]), part, np.array([len(part)]))
                    continue
                ends = np.cumsum([len(x) for x in texts])
                data = np.frombuffer(b"".join(texts), np.uint8)
                yield emit(ids[a:b], keys[a:b], np.zeros(b - a, np.int64), data, ends)

    return run


def suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """The suffix array of fewer than 2^21 symbols, in which 0 ends a string.

    Ranks of doubled prefixes are packed with the position into one 64-bit key, so each round is a
    plain sort of numbers. Suffixes that are equal up to their string's end keep text order.
    """
    n = len(symbols)
    place = np.arange(n, dtype=np.uint64)
    padded = np.concatenate((symbols, np.zeros(4, np.uint16))).astype(np.uint64)
    key, alive = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(4):
        step = padded[i : i + n]
        key = key << np.uint64(SYMBOL_BITS) | np.where(alive, step, 0).astype(np.uint64)
        alive &= step > 0
    depth, bits = 4, np.uint64(INDEX_BITS)
    # A suffix that has ended is told apart by its place from then on.
    end = np.flatnonzero(symbols == 0)
    left = end[np.searchsorted(end, np.arange(n))] - np.arange(n)
    packed = np.sort(key << bits | place)
    while True:
        order = (packed & np.uint64(MASK)).astype(np.int64)
        top = packed >> bits
        new = np.ones(n, bool)
        new[1:] = (top[1:] != top[:-1]) | (left[order[1:]] < depth)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64) - np.uint64(1)
        if depth > longest or new.all():
            return order
        after = np.zeros(n, np.uint64)
        after[: max(0, n - depth)] = rank[depth:]
        after[left < depth] = 0
        packed = np.sort((rank << bits | after) << bits | place)
        depth *= 2


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform of several strings.

    It keeps, for the first and the last suffix of every run, the suffix's position and how much
    it shares with its neighbour outside the run.
    """

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(x) + 1 for x in strings], np.int64)
        symbols = np.zeros(int(sizes.sum()), np.uint16)
        raw = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        symbols[:] = raw
        symbols += 1
        symbols[np.cumsum(sizes) - 1] = 0
        self.symbols, self.size = symbols, len(symbols)
        order = suffix_order(symbols, int(sizes.max()))
        before = symbols[order - 1]
        head = np.ones(self.size, bool)
        # A string's own start breaks runs: nothing precedes it.
        head[1:] = (before[1:] != before[:-1]) | (before[1:] == 0)
        run = np.flatnonzero(head)
        self.run_symbols, self.run_starts = before[run], run
        self.first, self.before_first = order[run], order[run - 1]
        shared = self._shared(self.first[1:], self.before_first[1:])
        self.first_shared = np.concatenate(([0], shared))
        self.last = np.append(self.before_first[1:], order[-1])
        self.last_shared = np.append(shared, 0)

    def _shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of suffix pairs, 8 symbols at a time."""
        wide = np.concatenate((self.symbols, np.zeros(8, np.uint16)))
        out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(open_):
            x, y = a[open_] + out[open_], b[open_] + out[open_]
            same = np.ones(len(open_), bool)
            for i in range(8):
                symbol = wide[np.minimum(x + i, self.size)]
                same &= (symbol == wide[np.minimum(y + i, self.size)]) & (symbol > 0)
                out[open_[same]] += 1
            open_ = open_[same]
        return out

    def matching_statistics(self) -> np.ndarray:
        """For each position the length of its longest match that starts elsewhere.

        Inside a run, a suffix shares with its neighbour one symbol less than the suffix one
        position earlier does with its own; so the sampled lengths are carried forward.
        """
        place = np.arange(self.size)
        best = np.zeros(self.size, np.int64)
        for at, shared in ((self.first, self.first_shared), (self.last, self.last_shared)):
            known = np.zeros(self.size, np.int64)
            sampled = np.zeros(self.size, bool)
            known[at], sampled[at] = shared, True
            source = np.maximum.accumulate(np.where(sampled, place, 0))
            np.maximum(best, known[source] - (place - source), out=best)
        return best


def match_batches(length: int, capacity: int = CAPACITY):
    """Mark repeated strings in (_id, _text, _start, _content), rows of one anchor side by side."""

    def marks(rows: list[tuple]) -> pa.RecordBatch:
        contents = [r[4] for r in rows]
        hit = RunLengthIndex(contents).matching_statistics() >= length
        edge = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
        first, last = edge[::2], edge[1::2]
        begins = np.concatenate(([0], np.cumsum([len(x) + 1 for x in contents])))
        row = np.searchsorted(begins, first, side="right") - 1
        pick = lambda i: np.array([r[i] for r in rows], np.int64)
        return pa.record_batch(
            [pa.array(pick(0)[row]), pa.array(pick(1)[row]), pa.array(pick(2)[row] + first - begins[row]),
             pa.array((last - first).astype(np.int32))], names=["_id", "_text", "_start", "_count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, group, group_size = [], 0, [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and row[3] != group[0][3]:
                    if size + group_size > capacity:
                        yield marks(held)
                        held, size = [], 0
                    held, size, group, group_size = held + group, size + group_size, [], 0
                group.append(row)
                group_size += len(row[4]) + 1
        if held and size + group_size > capacity:
            yield marks(held)
            held = []
        if held + group:
            yield marks(held + group)

    return run


def split_batches(length: int, width: int):
    """Cut segments where their strings' distance to the anchor passes a multiple of `width`.

    The core of a part is what all strings in that range of distances share, so strings that are
    equal get the same core wherever their segments began.
    """

    def digest(x: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "big", signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, start, count, anchor, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = 0
                while at < count:
                    cell = (anchor - at) // width
                    part = min(count - at, anchor - at - cell * width + 1)
                    whole = content[at : at + part + length - 1]
                    core = content[anchor - cell * width : anchor - (cell + 1) * width + 1 + length]
                    rows.append((id_, text, start + at, part, anchor - at, digest(core), digest(whole), whole))
                    at += part
            names = ["_id", "_text", "_start", "_count", "_anchor", "_core", "_whole", "_again", "_content"]
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.int64()] * 2 + [pa.bool_(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * (len(names) - 1)
            columns.insert(7, seen_again(*(np.array(c, np.int64) for c in columns[5:7])))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


def _resolved(segments: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Segments that occur elsewhere as a whole, and one copy of each kind that needs a closer look.

    The second frame has `_split`: whether its anchor has more kinds of content than fit an index.
    """
    kinds = stored(segments.groupBy("_core", "_whole").agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct(*PLACE)).alias("_one")), "segment-kinds")
    cores = kinds.groupBy("_core").agg(F.count(F.lit(1)).alias("_kinds")).where("_kinds > 1")
    alone = segments.where("not _again").join(kinds.where("_copies > 1"), ["_core", "_whole"], "left_semi")
    copied = segments.where("_again").select(MARK).unionByName(alone.select(MARK))
    return copied, kinds.join(cores, "_core").select(
        "_one.*", "_core", (F.col("_kinds") > limit).alias("_split"))


def _indexed(rows: DataFrame, length: int) -> DataFrame:
    return (rows.where("not _split").select("_id", "_text", "_start", "_core", "_content").repartition("_core")
            .sortWithinPartitions("_core").mapInArrow(match_batches(length), MARKS))


def _marks(documents: DataFrame, length: int, limit: int) -> DataFrame:
    """Runs of repeated string starts: (_id, _text, _start, _count)."""
    texts = documents.where(F.octet_length("text") >= length)
    segments = stored(texts.mapInArrow(segment_batches(length), SEGMENTS), "segments")
    out, open_ = _resolved(segments, limit)
    wanted = open_.groupBy("_id", "_text").agg(
        F.collect_list(F.struct("_start", "_count", "_anchor", "_core", "_split")).alias("_wanted"))
    fields = ", ".join(f"w.{c}" for c in ("_start", "_count", "_anchor", "_core", "_split"))
    content = f"encode(text, 'UTF-8'), cast(w._start + 1 as int), w._count + {length - 1}"
    left = stored(
        texts.join(wanted, ["_id", "_text"])
        .select("_id", "_text", F.expr(
            f"inline(transform(_wanted, w -> struct({fields}, substring({content}) as _content)))"))
        # A text that is there twice has these places twice.
        .dropDuplicates(["_id", "_text", "_start"]), "segment-contents")
    out, width = out.unionByName(_indexed(left, length)), length - GRAM + 1
    while not (left := left.where("_split")).isEmpty():
        width = -(-width // SPLIT)
        parts = stored(left.select(*PLACE, "_content").mapInArrow(
            split_batches(length, width), f"{SEGMENTS}, _content binary"), "segment-parts")
        copied, open_ = _resolved(parts, limit)
        left = stored(parts.drop("_core").join(open_, PLACE), "open-parts")
        out = out.unionByName(copied).unionByName(_indexed(left, length))
    return out


def covered(runs: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by the strings that start in `runs`."""
    spans: list[tuple[int, int]] = []
    for start, count in sorted((r["_start"], r["_count"]) for r in runs or ()):
        end = start + count + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def remove_repeats(documents: DataFrame, length: int = 400, limit: int = 2048) -> DataFrame:
    """Add `kept` (the remaining bytes) and `removed_spans` (array of start, end) to `documents`.

    `documents` needs `doc_id` and `text`; all its columns stay. Null texts count as empty. Texts
    are compared as UTF-8; a match never runs over a text's end. Rows that repeat, also with the
    same or a null `doc_id`, count as separate texts. A text shorter than `length` bytes is kept
    whole. `limit` is the number of distinct contents under one anchor from which it is split.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    limit = min(limit, CAPACITY // (2 * length))
    packed = rest_packed(documents, ["doc_id", "text"], ["kept", "removed_spans"])
    keyed = packed.withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_text": F.xxhash64("text")})
    marks = _marks(keyed.select("_id", "_text", "text"), length, limit)
    runs = marks.groupBy("_id", "_text").agg(F.collect_list(F.struct("_start", "_count")).alias("_runs"))
    joined = keyed.join(runs, ["_id", "_text"], "left").select(*packed.columns, "_runs")
    schema = packed.withColumns({
        "kept": F.lit(b""), "removed_spans": F.expr("array(struct(0L as start, 0L as end))")}).schema
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for a, b in text_slices(batch.column(at), 1 << 22):
                part = batch.slice(a, b - a)
                kept, all_spans = [], []
                for text, runs in zip(part.column(at).to_pylist(), part.column("_runs").to_pylist(), strict=True):
                    data, spans, pos, rest = (text or "").encode(), covered(runs, length), 0, []
                    for start, end in spans:
                        rest.append(data[pos:start])
                        pos = end
                    kept.append(b"".join([*rest, data[pos:]]))
                    all_spans.append([{"start": s, "end": e} for s, e in spans])
                spans = pa.array(all_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.record_batch(
                    [*part.columns[:-1], pa.array(kept, pa.binary()), spans], names=names)

    return rest_unpacked(joined.mapInArrow(cut, schema))


def readable(column: str) -> Column:
    """The text in remaining bytes, without the parts of characters that a cut left over."""
    return F.replace(F.make_valid_utf8(F.col(column).cast("string")), F.lit("\ufffd"), F.lit(""))


def remaining_text() -> Column:
    """What `remove_repeats` left of each text. A cut can fall inside a character; its rest is dropped."""
    return F.when(F.size("removed_spans") == 0, F.coalesce("text", F.lit(""))).otherwise(readable("kept"))


def span_digest(cleaned: DataFrame, *more: Column) -> DataFrame:
    """Per document of `remove_repeats`: bytes before, bytes and spans removed, hash of the rest.

    Columns in `more` follow.
    """
    removed: Column = F.expr("aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start)")
    return cleaned.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), *more)
