"""Encode and decode text with a SentencePiece BPE model, as a weighted finite-state transducer.

The model file is compiled into three machines: a normaliser that turns spaces into the model's
space sign and may add one in front, the pieces, and a byte fallback for characters without a
piece. Composed with an input, they form a lattice: its states are (position, last piece), its arcs
pieces, and its paths all ways to cut the input. An arc has a finite weight only if its piece may
follow the last one: the merge rules applied to the two together must leave them as they are.
BPE's own segmentation is the one path of finite weight, so the shortest path in the tropical
semiring (smallest sum of weights) finds it.

No piece reaches across the start of a word, so each distinct word is composed once per task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import rest_packed, rest_unpacked, text_slices

SPACE = "▁"
FREE = -2


@dataclass
class PieceTransducer:
    """`pieces`: text to id. `scores` by id: the piece with the higher score is merged first."""

    pieces: dict[str, int]
    scores: list[float]
    bytes_: list[int]
    texts: list[str]
    add_space: bool = True
    limit: int = 500_000
    arcs: dict[str, int] = field(default_factory=dict)
    words: dict[str, bytes] = field(default_factory=dict)
    follows: dict[int, bool] = field(default_factory=dict)
    merged_from: dict[int, tuple[int, int] | None] = field(default_factory=dict)
    edges: dict[tuple[int, bool], list[tuple[int, float]]] = field(default_factory=dict)
    output: pa.Array | None = None

    def __post_init__(self):
        # Every start of a piece: the piece that ends there, or -1 to read on.
        for text, piece in self.pieces.items():
            for end in range(1, len(text)):
                self.arcs.setdefault(text[:end], -1)
            if len(text) == 1 or self.last_merge(piece) is not None:
                self.arcs[text] = piece
        # A line break without a piece of its own merges with nothing, so words end there too.
        line = "" if any("\n" in t for t in self.pieces) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + ("|\n+" if line else ""))

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in ids]
        plain = {texts[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(SPACE in t.lstrip(SPACE) for t in plain):
            raise ValueError("pieces that reach across the start of a word are not supported")
        return cls(plain, [model.get_score(i) for i in ids], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], texts,
                   add_space=model.encode("a")[:1] != [plain.get("a")])

    def last_merge(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge makes `piece`; null for single characters."""
        if piece not in self.merged_from:
            parts = self._merge([self.pieces[c] for c in self.texts[piece]], stop=2) \
                if all(c in self.pieces for c in self.texts[piece]) else [piece]
            self.merged_from[piece] = tuple(parts) if len(parts) == 2 else None
        return self.merged_from[piece]

    def _merge(self, parts: list[int], stop: int = 1) -> list[int]:
        """Apply merges by score, leftmost first, until none is left or `stop` parts remain."""
        while len(parts) > stop:
            best, at = -inf, -1
            for i in range(len(parts) - 1):
                whole = self.pieces.get(self.texts[parts[i]] + self.texts[parts[i + 1]])
                if whole is not None and self.scores[whole] > best:
                    best, at = self.scores[whole], i
            if at < 0:
                break
            parts[at : at + 2] = [self.pieces[self.texts[parts[at]] + self.texts[parts[at + 1]]]]
        return parts

    def edge(self, piece: int, right: bool) -> list[tuple[int, float]]:
        """What stands at one end of `piece` while it is being merged, from its character on.

        Each comes with the score of the merge that replaces it.
        """
        key = piece, right
        if key not in self.edges:
            chain = [(piece, -inf)]
            while (halves := self.last_merge(piece)) is not None:
                after, piece = self.scores[piece], halves[right]
                chain.append((piece, after))
            self.edges[key] = chain[::-1]
        return self.edges[key]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the merge rules leave this pair of pieces as it is.

        Both are merged side by side, the higher score first and the left one on a tie. The pair
        breaks if what meets at the border can itself be merged before either side moves on.
        """
        key = left << 32 | right
        if key in self.follows:
            return self.follows[key]
        if len(self.follows) > self.limit:
            self.follows.clear()
        a, b, i, j, fits = self.edge(left, True), self.edge(right, False), 0, 0, True
        while fits:
            (x, next_x), (y, next_y) = a[i], b[j]
            across = self.pieces.get(self.texts[x] + self.texts[y])
            if across is not None:
                score = self.scores[across]
                # Merges on the left come first on a tie, those on the right last.
                fits = not (score > next_x and score >= next_y)
            if next_x == next_y == -inf:
                break
            if next_x >= next_y:
                i += 1
            else:
                j += 1
        self.follows[key] = fits
        return fits

    def compose(self, word: str) -> list[int]:
        """The shortest path through the lattice of one normalised word.

        Arcs weigh nothing or infinitely much, and one path of finite weight leads to each position.
        So the search follows long arcs first, and a position with no way on is never tried again.
        """
        size, arcs, follows = len(word), self.arcs, self.follows
        starts, path, dead = [], [], set()
        start, last, stop = 0, FREE, size  # arcs from `start` may reach up to `stop`
        while start < size:
            to = 0
            for end in range(start + 1, stop + 1):
                piece = arcs.get(word[start:end])
                if piece is None:
                    break
                if piece >= 0 and end not in dead:
                    if last != FREE:
                        fits = follows.get(last << 32 | piece)
                        if not (self.may_follow(last, piece) if fits is None else fits):
                            continue
                    to, found = end, piece
            if not to and stop == size and word[start] not in self.pieces and start + 1 not in dead:
                to, found = start + 1, FREE  # the byte fallback's arc; nothing merges with it
            if to:
                starts.append(start)
                path.append(found)
                start, last, stop = to, found, size
            else:
                dead.add(start)
                start, stop = starts.pop(), start - 1
                path.pop()
                last = path[-1] if path else FREE
        if FREE not in path:
            return path
        parts = zip(path, starts, [*starts[1:], size], strict=True)
        return [i for piece, a, b in parts
                for i in ([piece] if piece != FREE else [self.bytes_[x] for x in word[a:b].encode("utf-8", "surrogatepass")])]

    def normalise(self, text: str) -> str:
        text = text.replace(" ", SPACE)
        return SPACE + text if text and self.add_space else text

    def encode(self, text: str) -> bytes:
        """The ids of a text's pieces, as little-endian 32-bit numbers."""
        words = self.word.findall(self.normalise(text))
        if len(self.words) > self.limit:
            self.words = {}
        for word in set(words).difference(self.words):
            self.words[word] = array("i", self.compose(word)).tobytes()
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> list[str]:
        """The texts that runs of pieces stand for, run backwards through the transducer.

        Text i has the ids from `offsets[i]` up to `offsets[i + 1]`.
        """
        if self.output is None:
            output = [t.replace(SPACE, " ").encode("utf-8") for t in self.texts]
            for value, id_ in enumerate(self.bytes_):
                output[id_] = bytes([value])
            self.output = pa.array(output, pa.large_binary())
        spelt = self.output.take(ids)
        if not len(spelt):
            return [""] * (len(offsets) - 1)
        data, ends = memoryview(spelt.buffers()[2]), np.frombuffer(spelt.buffers()[1], np.int64)[offsets].tolist()
        texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return [t[1:] if self.add_space and t[:1] == " " else t for t in texts]


@cache
def transducer(path: str) -> PieceTransducer:
    return PieceTransducer.load(path)


def _mapped(texts: DataFrame, used: str, name: str, empty: object, make) -> DataFrame:
    packed = rest_packed(texts, [used], [name])
    schema = packed.withColumn(name, empty).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column, part in make(batch):
                yield pa.record_batch([*part.columns, column], names=names)

    return rest_unpacked(packed.mapInArrow(run, schema))


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(texts: DataFrame, model: str | None = None) -> DataFrame:
    """Add `ids` (array<int>) to `texts`, which needs `text`. Null and empty texts have none.

    `model` is the path of a SentencePiece BPE model that every executor can read; by default
    piece_bpe_32k.model in $TOKENIZER_DIR. Other columns and repeated rows stay.
    """
    path = _path(model)

    def make(batch):
        machine = transducer(path)
        for a, b in text_slices(batch.column(0)):
            part = batch.slice(a, b - a)
            found = [machine.encode(t or "") for t in part.column(0).to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found])))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))), part

    return _mapped(texts, "text", "ids", F.array(F.lit(0)), make)


def decode(pieces: DataFrame, model: str | None = None) -> DataFrame:
    """Add `decoded` to `pieces`, which needs `ids`. Null ids decode to the empty text."""
    path = _path(model)

    def make(batch):
        machine = transducer(path)
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            sizes = pc.fill_null(pc.list_value_length(part.column(0)), 0)
            offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            yield pa.array(machine.decode(pc.list_flatten(part.column(0)), offsets), pa.string()), part

    return _mapped(pieces, "ids", "decoded", F.lit(""), make)
