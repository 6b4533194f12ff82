"""Array kernels over whole Arrow text columns.

The Python passes of this package never loop over words. They view the UTF-8
bytes of many texts as one array, find and hash all words at once, and gather
runs of values with index arithmetic. Words are runs of bytes other than ASCII
white space (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# texts are handled in slices of about this many bytes, so temporary arrays stay small
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_PRIME = np.uint64((1 << 31) - 1)
_BASES = 1_234_567_891, 987_654_323  # two bases modulo one prime give 62 bits
_POWERS: dict[int, np.ndarray] = {}


def _reduce(x: np.ndarray) -> np.ndarray:
    return x - x // _PRIME * _PRIME  # numpy divides by a constant much faster than it takes remainders


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime, kept from call to call."""
    known = _POWERS.get(base, np.ones(1, np.uint32))
    if len(known) < n:
        known = np.ones(1, np.uint64)
        while len(known) < max(n, SLICE_BYTES + 1):
            known = np.concatenate([known, _reduce(known * np.uint64(pow(base, len(known), int(_PRIME))))])
        known = known[: max(n, SLICE_BYTES + 1)].astype(np.uint32)
        if n <= SLICE_BYTES + 1:  # those of a very long text aren't worth their memory
            _POWERS[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a good hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes and where each text begins and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of rows; null texts are empty. A longer text has a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words in order of text: byte positions, the row of each, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


class RangeHash:
    """Hashes of any byte ranges of one array, from one pass of prefix sums.

    The bytes are the digits of two numbers modulo a prime. A modulus of 2**64 would
    be faster, but regular texts of two letters then share a hash.
    """

    def __init__(self, data: np.ndarray):
        self.sums = []
        for base in _BASES:
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * _powers(base, len(data)), out=sums[1:])
            self.sums.append(sums)

    def _moved(self, base: int, sums: np.ndarray, start: np.ndarray | slice) -> np.ndarray:
        inverse = _powers(pow(base, -1, int(_PRIME)), len(self.sums[0]))[start]
        return _reduce(_reduce(sums) * inverse)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash per range; equal bytes give equal hashes wherever they stand."""
        one, two = (self._moved(base, s[end] - s[start], start) for base, s in zip(_BASES, self.sums, strict=True))
        return mix((one << np.uint64(32) | two) + mix((end - start).astype(np.uint64)))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, in order of position."""
        if len(self.sums[0]) <= width:
            return np.zeros(0, np.uint64)
        one, two = (self._moved(b, s[width:] - s[:-width], slice(0, -width)) for b, s in zip(_BASES, self.sums, strict=True))
        return mix(one << np.uint64(32) | two)


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(start - ends + length, length)]


def sums_by_run(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i] : first[i + 1]]``; empty runs give 0."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
