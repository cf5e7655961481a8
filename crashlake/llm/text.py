"""Words, word codes and Arrow helpers shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  ``bytes.split()`` cuts UTF-8 text at exactly these six characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

WORD = r"[^\x20\x09-\x0D]+"


def each_text(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes, converted a few at a time."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).cast(pa.binary()).to_pylist()


class WordCodes(dict):
    """Word to a 64-bit code that is the same in every process; forgets when it grows large."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def buckets(codes: np.ndarray, bits: int) -> np.ndarray:
    """Word codes and codes of neighbouring word pairs, hashed to ``2 ** bits`` buckets."""
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ codes[1:]
    mixed = np.concatenate([codes, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
