"""Remember what a tokenizer makes of each space-separated chunk of text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

EDGE = re.compile(r"^\s|\s$|^$|[\x1c-\x1f\x85]")
CONTROL = re.compile(r"[\x1c-\x1f\x85]")


class ChunkCache:
    """Encode texts chunk by chunk, each distinct chunk once.

    `encode` maps a list of texts to their ids as little-endian 32-bit numbers. It must treat a
    space between two visible characters as a place that nothing it looks at reaches across.
    `spaced` tells for each id whether its text begins with a space. Texts in which white space
    meets a space are encoded as a whole. Beyond `limit` chunks the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], spaced: np.ndarray, limit: int = 1_000_000):
        self.encode, self.spaced, self.limit = encode, spaced, limit
        self.known: dict[str, bytes | None] = {}

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk with a space before it, from texts that hold many chunks."""
        if not chunks:
            return []
        ids = b"".join(self.encode([" " + " ".join(chunks[i : i + 256]) for i in range(0, len(chunks), 256)]))
        cuts = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist()
        if len(cuts) != len(chunks):  # a tokenizer that doesn't keep the space with what follows
            return self.encode([" " + x for x in chunks])
        return [ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]

    def __call__(self, texts: list[str]) -> Iterable[bytes]:
        chunks = [text.split(" ") for text in texts]
        firsts = self.encode([c[0] for c in chunks])
        if len(self.known) > self.limit:
            self.known = {}
        new = [x for x in set().union(*(c[1:] for c in chunks)) if x not in self.known]
        # Stripping is much faster than the pattern, which few texts need.
        plain = [x for x in new if x and x.strip() == x]
        if CONTROL.search("".join(plain)):
            plain = [x for x in plain if not CONTROL.search(x)]
        if len(plain) < len(new):
            self.known.update(dict.fromkeys(new))
        self.known.update(zip(plain, self._encode_chunks(plain), strict=True))
        for text, (first, *rest), ids in zip(texts, chunks, firsts, strict=True):
            more = list(map(self.known.__getitem__, rest))
            if EDGE.search(first) or None in more:
                yield self.encode([text])[0]
            else:
                yield b"".join([ids, *more])
