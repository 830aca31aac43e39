"""Helpers for tasks that work on Arrow batches and flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(column: pa.Array) -> tuple[pa.Array, list[int]]:
    """The values of a sorted column and the position after the last row of each."""
    encoded = pc.run_end_encode(column)
    return encoded.values, encoded.run_ends.to_pylist()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows_at_once: int) -> Iterator[pa.RecordBatch]:
    """The rows of a stream sorted by ``key``, in batches that never part the rows of one key.

    Batches have about ``rows_at_once`` rows; a key with more rows is one batch.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows_at_once:
            continue
        ends = runs(batch.column(key))[1]
        if len(ends) == 1 and len(held) > 1 and batch.column(key)[0] == held[-2].column(key)[-1]:
            continue
        rows = _joined(held)
        ends = runs(rows.column(key))[1]
        if len(ends) > 1:
            yield rows.slice(0, ends[-2])
            held, count = [rows.slice(ends[-2])], len(rows) - ends[-2]
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, end to end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
