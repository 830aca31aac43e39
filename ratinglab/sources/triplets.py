"""Rating triplets as headerless, space-separated text: ``movie_id user_id rating``.

This is the plain interchange format of factorization tools: the movie comes
first, single spaces separate the fields, there is no header and no quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPLET_SCHEMA = "movie_id BIGINT, user_id BIGINT, rating DOUBLE"


def triplet_lines(df: DataFrame) -> DataFrame:
    """One text line per row. Doubles print in their shortest exact form, so they read back unchanged."""
    return df.select(
        F.concat_ws(" ", F.col("movie_id").cast("string"), F.col("user_id").cast("string"),
                    F.col("rating").cast("string")).alias("value"),
        *[c for c in df.columns if c not in ("movie_id", "user_id", "rating")],
    )


def write_triplets(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write triplets under ``path``; with ``partition_by``, one folder per value."""
    lines = triplet_lines(df.select("movie_id", "user_id", "rating", *([partition_by] if partition_by else [])))
    writer = lines.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Read triplet text with a declared schema (partition folders become columns)."""
    return spark.read.schema(TRIPLET_SCHEMA).option("sep", " ").option("header", "false").csv(path)
