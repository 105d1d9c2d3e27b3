"""Words and word shingles of whole texts as 64-bit hashes, a batch at a time.

Words are runs of bytes other than ASCII white space, compared with A-Z in
lower case.  Everything works on the UTF-8 bytes of an Arrow column with
vectorised arithmetic, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
HASHED_AT_ONCE = 1 << 18  # bytes of text; hashing takes many times as much memory
_BASE = np.uint64(0x9E3779B97F4A7C13)  # an odd multiplier, 3 modulo 8
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection for each salt)."""
    h = h ^ np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64), 7)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(n, _BASE if which == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


@dataclass
class Words:
    """Words of the rows ``row0 .. row0 + len(first) - 2`` of a batch."""

    row0: int
    data: np.ndarray  # bytes of the texts, one after the other
    text: np.ndarray  # where each text starts in data, and the end of the last
    start: np.ndarray  # where each word starts in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the number of words

    def rows(self) -> Iterator[tuple[int, slice]]:
        """Each row of the batch with the slice of its words."""
        for i in range(len(self.first) - 1):
            yield self.row0 + i, slice(int(self.first[i]), int(self.first[i + 1]))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return (np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes; a longer text is a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def words_of(column: pa.Array) -> Iterator[Words]:
    """The hashed words of all rows, in chunks of whole rows."""
    raw, offsets = utf8(column)
    for lo, hi in chunks(offsets, HASHED_AT_ONCE):
        data, text = raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        word = np.zeros(len(data) + 1, bool)
        word[:-1] = ~SPACE[data]
        inner = text[:-1][text[:-1] < len(data)]
        begins = word[:-1].copy()
        begins[1:] &= ~word[:-2]
        begins[inner] = word[inner]
        ends = ~word[1:]
        ends[inner[inner > 0] - 1] = True
        ends &= word[:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power("up", len(data)), out=total[1:])
        h = mix((total[end] - total[start]) * _power("down", len(data) + 1)[start], 1)
        yield Words(lo, data, text, start, end, h, np.searchsorted(start, text))


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words in order; of the whole text if it is shorter."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(k, n)
    total = np.full(n - width + 1, width, np.uint64)
    for j in range(width):
        total = total * _BASE + hashes[j : n - width + 1 + j]
    return mix(total, 2)
