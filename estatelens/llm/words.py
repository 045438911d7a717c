"""Words of texts as UTF-8 bytes, and a memory for numbers made of them."""

from __future__ import annotations

from collections.abc import Callable

#: Keeps digits, lower-case letters and all bytes above ASCII; capitals become small, the rest spaces.
LETTERS = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(128)) + bytes(
    range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return text.encode().translate(LETTERS).split() if text else []


class WordNumbers(dict):
    """A number for each word, made once. Beyond `limit` words the memory starts anew."""

    def __init__(self, number: Callable[[bytes], int], limit: int = 1_000_000):
        self.number, self.limit = number, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = self.number(word)
        return found
