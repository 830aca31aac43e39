"""Left joins of many rows with a table of one row per key, when a few keys have a large part of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many of the most frequent keys are dealt out, and into how many parts each.
HOT_KEYS = 100
HOT_PARTS = 64
#: About how many rows a task gets when rows are shuffled by a key with few rows each.
PARTITION_ROWS = 1_000_000
#: Keys that the search for frequent ones keeps count of.
TRACKED_KEYS = 10_000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """One row with an array of the keys that most rows have, found in one pass by a sketch of bounded size."""
    top = F.call_function("approx_top_k", F.col(key), F.lit(HOT_KEYS), F.lit(TRACKED_KEYS))
    return rows.where(F.col(key).isNotNull()).agg(F.transform(top, lambda x: x["item"]).alias("keys"))


def largest_keys(table: DataFrame, key: str, count: str) -> DataFrame:
    """As ``frequent_keys``, from a table that has the ``count`` of each key."""
    return table.where(F.col(key).isNotNull()).orderBy(F.desc(count), key).limit(HOT_KEYS).agg(F.collect_list(key).alias("keys"))


def is_among(hot: DataFrame, key: str) -> Column:
    """Whether ``key`` is in the one array ``keys`` of ``hot``."""
    return F.coalesce(F.array_contains(hot.select("keys").scalar(), F.col(key)), F.lit(False))


def by_key(rows: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` shuffled by ``key`` to partitions of about PARTITION_ROWS rows, given how many rows there are in ``total``.

    A task then needs the same memory whatever the size of the table.
    """
    parts = max(-(-total // PARTITION_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, key)


def join_dealt(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``; rows of ``hot`` keys are dealt to many tasks.

    ``hot`` is one row with the array ``keys``. It decides where rows meet, never
    what is joined: a hot key's row of ``table`` is copied to each part of its rows.
    """
    is_hot = is_among(hot, key)
    part = F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_PARTS)).cast("int")).otherwise(0)
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    copies = table.withColumn("_part", F.explode(parts))
    return rows.withColumn("_part", part).join(copies, [key, "_part"], "left").drop("_part")
