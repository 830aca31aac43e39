"""Shuffle a table of documents at random into training shards of equal row counts.

Two passes, so that a table of any size is permuted with bounded memory:

1. A seeded hash scatters the rows uniformly into buckets of about
   ``bucket_bytes``.
2. Each bucket is put in random order (Spark's ``shuffle`` is a Fisher-Yates
   shuffle) and its rows are dealt to the shards in turn, continuing where the
   bucket before it stopped. Shards therefore differ by at most one row and
   their slots have no gaps.

Rows are scattered by id and text, so neither a source nor a text that many
documents share lands in one bucket; only whole repeated rows stay together.
Null texts and null ids are rows like any other; an empty table gives an empty
result. Columns of the input named ``shard`` or ``slot``, in any case, are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 24 << 20


def text_bytes(text: str = "text"):
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint")


def shuffle_into_shards(
    docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) with their ``shard`` and ``slot``."""
    total = docs.agg(F.sum(text_bytes() + 64)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    # One row per bucket: how many rows the buckets before it hold.
    offsets = (
        docs.select(bucket)
        .groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("offset"))
    )
    # The order inside a bucket is fixed before it is shuffled, so a task that runs again gives the same result.
    filled = (
        docs.select(bucket, F.xxhash64(F.lit(seed + 1), "doc_id", "text").alias("key"), F.struct(*kept).alias("row"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .groupBy("bucket")
        .agg(F.collect_list("row").alias("rows"))
    )
    turn = F.col("offset") + F.col("position")
    return (
        filled.join(offsets, "bucket")
        .select("offset", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("position", "row"))
        .select("row.*", F.pmod(turn, F.lit(shards)).cast("int").alias("shard"), F.floor(turn / shards).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 7) -> None:
    """Shuffle ``docs`` and write one folder per shard, its files in slot order."""
    placed = shuffle_into_shards(docs, shards, seed)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
