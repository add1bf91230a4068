"""Tokenise a batch of texts into flat arrays of characters and words."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from snapledger.llm.arrays import sizes_to_offsets, mix64

SPACE = ord(" ")

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# All cased letters and punctuation are in the first two Unicode planes.
_FOLDED_CODE_POINT_LIMIT = 0x20000


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, ...]:
    """Wrap each text in `before` and `after`, concatenate, and return (code points, offsets)."""
    strings = [
        f"{before}{text.decode(errors='replace')}{after}"
        for text in to_utf8_bytes(texts)
    ]
    chars = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return chars, sizes_to_offsets(np.fromiter(map(len, strings), np.int64))


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (code points, offsets) of the texts as lower-case words, each followed by one space.

    A word is a run of letters, digits and combining marks.
    """
    chars, offsets = code_points(texts, after=" ")
    chars = _build_folding_table().take(chars)
    is_word_char = chars != SPACE
    keep_indices = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
    return chars.take(keep_indices), np.searchsorted(keep_indices, offsets)


class Words:
    """Case-folded words of a text batch. Text i has words `offsets[i] .. offsets[i + 1] - 1`."""

    def __init__(self, texts: pa.Array):
        chars, char_offsets = folded(texts)
        ends = np.flatnonzero(chars == SPACE)
        self.lengths = np.diff(ends, prepend=-1) - 1
        self.offsets = np.searchsorted(ends, char_offsets)
        self._starts = ends - self.lengths
        self._sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(chars)) * chars, out=self._sums[1:])
        self._to_origin = _powers(_HASH_BASE_INVERSE, len(chars))[self._starts]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hash(slice(None), self.lengths + 1)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, hashes) of `length`-character prefixes, skipping shorter words."""
        indices = np.flatnonzero(self.lengths >= length)
        return indices, self._hash(indices, length)

    def _hash(
        self, indices: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        starts = self._starts[indices]
        polynomial = (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._to_origin[indices]
        return mix64(polynomial).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _build_folding_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[:_FOLDED_CODE_POINT_LIMIT] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in map(chr, range(_FOLDED_CODE_POINT_LIMIT))
    ]
    return table
