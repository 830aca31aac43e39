"""Keep the rows whose key occurs more than once, in one shuffle and constant memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_with_shared_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null bigint ``key`` at least one other row has too.

    Rows are dealt and sorted by the key, then read in order: a row stays if a
    neighbour has its key. No group is held in memory, so one key may have any
    number of rows.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_key, held_shared = None, None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            shared = np.zeros(len(keys), bool)
            same = keys[1:] == keys[:-1]
            shared[1:] = same
            shared[:-1] |= same
            if held is not None:
                joins = bool(keys[0] == held_key)
                shared[0] |= joins
                if joins or held_shared:
                    yield held
            # The last row waits for the next batch, which may hold its only partner.
            held, held_key, held_shared = batch.slice(len(keys) - 1), keys[-1], bool(shared[-1])
            shared[-1] = False
            if shared.any():
                yield batch.filter(pa.array(shared))
        if held_shared:
            yield held

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(keep, rows.schema)
