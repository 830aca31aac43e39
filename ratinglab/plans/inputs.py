"""Model inputs shared by the jobs: usable ratings, fixed folds, movie attributes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import FOLD_TEST, FOLD_TRAIN, FOLD_VALIDATION, fixed_fold, utc_year
from ratinglab.functions.joins import frequent_keys, join_dealt
from ratinglab.operators.features import movie_attributes
from ratinglab.sources import tables
from ratinglab.workspace import warehouse


def in_fold(fold: str):
    return fixed_fold("ts") == F.lit(fold)


def usable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings with non-null rating and ts."""
    return tables.scored_ratings(tables.ratings(spark, source_dir))


def with_attributes(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings plus release year, movie age at rating and genre-set key.

    Ratings of the most rated movies are dealt to many tasks.
    """
    attrs = movie_attributes(movies).select("movie_id", "year_released", "tagset")
    return join_dealt(rows, attrs, "movie_id", frequent_keys(rows, "movie_id")).withColumn(
        "year_diff", (utc_year("ts") - F.col("year_released")).cast("int")
    )


def folds(spark: SparkSession, source_dir: str, attributes: bool = False):
    """``(train, test, validation)`` of the fixed rule, optionally with attributes."""
    rows = usable(spark, source_dir)
    if attributes:
        rows = with_attributes(rows, tables.movies(spark, source_dir))
    return (
        rows.where(in_fold(FOLD_TRAIN)),
        rows.where(in_fold(FOLD_TEST)),
        rows.where(in_fold(FOLD_VALIDATION)),
    )


def train_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return usable(spark, source_dir).where(in_fold(FOLD_TRAIN))


def output_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse(spark, source_dir)}/{name}"


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` (memory, spilling to disk) while a multi-pass job reads it.

    Only for jobs that materialize their result before returning; the rows
    are released afterwards.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
