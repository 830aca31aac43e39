"""Join a table with one row per key to all rows that have the key, however many share one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if over one row in so many has it, so there are fewer hot keys than this.
HOT_SHARE = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one row per ``key`` and the ``count`` of its rows.

    Rows of hot keys stay where they are: at most HOT_SHARE rows of ``per_key``
    are broadcast to them. All others are shuffled by the key.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_SHARE > F.lit(total)
    hot = F.broadcast(per_key.where(is_hot))
    others = rows.join(F.broadcast(per_key.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(per_key.where(~is_hot), key))
