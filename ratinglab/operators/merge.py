"""Upserts: fold delivered rows into the catalogue and the rating log.

Each upsert is one grouped ``max`` over a struct whose field order encodes
the precedence rule, applied to the union of current and delivered rows.
There is no join, so the hot movie is not a problem: the group key is the
movie (catalogue) or the (user, movie) pair (ratings). Applying the same
deliveries to the result again leaves it unchanged, because the delivered
rows win again with the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_catalogue(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Latest delivered title and genres per movie; movies without deliveries keep theirs.

    ``current``: movie_id, title, genres and optionally updated_from.
    ``delivered``: movie_id, title, genres, received_at, source_file, line_no.
    Among delivered rows the greatest (received_at, source_file, line_no)
    wins; ``updated_from`` names the winning file.
    """
    if "updated_from" not in current.columns:
        current = current.withColumn("updated_from", F.lit(None).cast("string"))
    base = current.select(
        "movie_id",
        F.struct(
            F.lit(0).alias("delivered"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("title"),
            F.col("genres"),
            F.col("updated_from"),
        ).alias("_c"),
    )
    new = delivered.select(
        "movie_id",
        F.struct(
            F.lit(1).alias("delivered"),
            F.col("received_at"),
            F.col("source_file"),
            F.col("line_no"),
            F.col("title"),
            F.col("genres"),
            F.col("source_file").alias("updated_from"),
        ).alias("_c"),
    )
    return (
        base.unionByName(new)
        .groupBy("movie_id")
        .agg(F.max("_c").alias("_w"))
        .select("movie_id", F.col("_w.title").alias("title"), F.col("_w.genres").alias("genres"),
                F.col("_w.updated_from").alias("updated_from"))
    )


def merge_ratings(log: DataFrame, delivered: DataFrame) -> DataFrame:
    """One current rating per (user, movie).

    The greatest ts wins; on equal ts a delivered row beats a log row; among
    delivered rows the later received_at, then source_file, then line_no;
    among log rows the greater rating.
    """
    old = log.select(
        "user_id",
        "movie_id",
        F.struct(
            F.col("ts"),
            F.lit(0).alias("delivered"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("rating"),
        ).alias("_c"),
    )
    new = delivered.select(
        "user_id",
        "movie_id",
        F.struct(
            F.col("ts"),
            F.lit(1).alias("delivered"),
            F.col("received_at"),
            F.col("source_file"),
            F.col("line_no"),
            F.col("rating"),
        ).alias("_c"),
    )
    return (
        old.unionByName(new)
        .groupBy("user_id", "movie_id")
        .agg(F.max("_c").alias("_w"))
        .select("user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts"))
    )
