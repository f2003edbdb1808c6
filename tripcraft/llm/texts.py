"""Texts of an Arrow column as one byte array, and words and hashes over it.

Operators that look at every word of a corpus work on whole Arrow batches
with NumPy instead of on one Python string at a time. A word is a run of
bytes other than space and the ASCII controls tab to carriage return. In
UTF-8 those bytes never occur inside another character, so byte positions
are safe to cut at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int, lower: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN + np.uint64(seed))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts joined into one byte array, and the n + 1 offsets between them. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return joined, offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1_000_000) -> list[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes each, so that work arrays stay small; a longer text stands alone."""
    cuts, n = [0], len(offsets) - 1
    while cuts[-1] < n:
        at = int(np.searchsorted(offsets, offsets[cuts[-1]] + most, side="right")) - 1
        cuts.append(min(n, max(at, cuts[-1] + 1)))
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches with about a megabyte of text at a time; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        yield from (batch.slice(a, b - a) for a, b in slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])))


@dataclass
class Words:
    """Words of several texts: byte range of each, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """All words of the texts; none crosses from one text into the next. ``space`` tells which bytes stand between words."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    solid = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.concatenate([[True], ~solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | np.concatenate([~solid[1:], [True]]))) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


_STEP = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(seed, lower)[data] * _power(_STEP, len(data)), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power(_BACK, len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * _GOLDEN)


def window_hashes(values: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of every n consecutive values, in order; shorter input gives none."""
    size = len(values) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out, step = np.zeros(size, np.uint64), np.uint64(_STEP ^ (seed << 1))
    for i in range(n):
        out = out * step + values[i : i + size]
    return mix(out + np.uint64(seed))


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """For the values of several texts laid end to end: whether n values from here lie in one text."""
    count = int(first[-1])
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(count) + n <= ends


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie within ``length`` of one of the starts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
