"""The stored tables, read with declared schemas.

Declaring the schema keeps the plan stable and skips footer-based inference;
Parquet still prunes columns and takes pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
LINES_SCHEMA = "source_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_file_deliveries": LINES_SCHEMA,
}

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ratings")


def movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "movies")


def rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "rating_lines")


def movie_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "movie_lines")


def scored_ratings(ratings_df: DataFrame) -> DataFrame:
    """Ratings usable by models: rating and ts both present."""
    return ratings_df.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
