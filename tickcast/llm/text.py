"""Vectorised word and byte-string hashes over Arrow text columns.

A text is its UTF-8 bytes; null counts as the empty text. Words are maximal
runs of bytes outside `SPACE`. Rows are worked on in pieces of about a
megabyte, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODE = BYTE_CODE.copy()
FOLDED_CODE[ord("A") : ord("Z") + 1] = BYTE_CODE[ord("a") : ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Text(NamedTuple):
    """Texts `first` to `end` of a column: their bytes, and where each begins and ends in them."""

    first: int
    end: int
    data: np.ndarray
    offsets: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Text]:
    """Consecutive rows of a string column with about `limit` bytes together, one row at least."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Text(first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


class Rolling:
    """Hashes of any byte ranges of one piece in constant time each."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODE):
        self._size = 1 << max(20, int(len(data)).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _powers(_BASE, self._size)[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _powers(pow(_BASE, -1, 1 << 64), self._size)[start])


class Words(NamedTuple):
    """Words of a piece in order: byte range, row within the piece, and how many each row has."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    count: np.ndarray


def words(text: Text, space: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that `space` does not mark; they end with their row."""
    inside = np.concatenate(([False], ~space[text.data], [False]))
    begins = np.zeros(len(text.data) + 1, bool)
    begins[text.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | begins))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | begins))
    bounds = np.searchsorted(start, text.offsets)
    count = np.diff(bounds)
    return Words(start, end, np.repeat(np.arange(len(count)), count), count)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` neighbouring hashes, in order."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    n = len(hashes) - length + 1
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = mix(total + hashes[i : i + n])
    return total
