"""Texts of Arrow batches as flat byte arrays, and hashes of their substrings.

Tasks work on slices of a batch that hold a bounded number of text bytes, so
memory follows the slice and not the batch; one text longer than the bound is
a slice of its own.

Substring hashes come from prefix sums of ``value(byte) * BASE ** position``
modulo 2**64: the hash of any substring is a difference of two sums, scaled
back by the inverse power, and so costs the same at every length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], text_column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in order, in slices of at most ``max_bytes`` of text or one row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text_column))
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column end to end, and where each row starts (one more for the end)."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


class _Powers:
    """Powers of BASE and of its inverse, grown to the longest array seen."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 4096)
            self.up = _powers(BASE, size)
            self.down = _powers(BASE_INVERSE, size)
        return self.up, self.down


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class SubstringHashes:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` bytes from every position."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def distinct_rows(keys: np.ndarray) -> np.ndarray:
    """True where a sorted array starts a new value."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return first


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)
