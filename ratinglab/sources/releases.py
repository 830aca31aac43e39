"""Published releases of a rating log: folders of ``::``-separated text files, plain or archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.joins import frequent_keys, join_dealt
from ratinglab.sources.text_files import read_lines


def parse_release_ratings(lines: DataFrame) -> DataFrame:
    """``user_id::movie_id::rating::ts`` lines as typed columns; what is empty or no number is null."""
    fields = F.split("line", "::", -1)
    types = {"user_id": "bigint", "movie_id": "bigint", "rating": "double", "ts": "bigint"}
    return lines.select(
        "source_file", "line_no", *(F.get(fields, i).try_cast(t).alias(c) for i, (c, t) in enumerate(types.items()))
    )


def parse_release_movies(lines: DataFrame) -> DataFrame:
    """One row per movie of ``movie_id::title::genres`` lines; of several lines of a movie, the last.

    Only the first two separators count, later ones stay in genres.
    """
    fields = F.split("line", "::", 3)
    text = lambda i: F.coalesce(F.get(fields, i), F.lit(""))
    rows = lines.select(
        F.get(fields, 0).try_cast("bigint").alias("movie_id"),
        F.struct("source_file", "line_no", text(1).alias("title"), text(2).alias("genres")).alias("row"),
    )
    last = rows.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.max("row").alias("row"))
    return last.select("movie_id", "row.title", "row.genres")


def load_rating_release(spark: SparkSession, ratings_path: str, movies_path: str) -> DataFrame:
    """Every rating line of a release, with its file and line number and its movie's title and genres.

    Both paths are folders of text files and zip archives. Repeated ratings stay;
    title and genres are null for movies without a catalogue line.
    """
    ratings = parse_release_ratings(read_lines(spark, ratings_path))
    movies = parse_release_movies(read_lines(spark, movies_path))
    return join_dealt(ratings, movies, "movie_id", frequent_keys(ratings, "movie_id")).select(
        "source_file", "line_no", "user_id", "movie_id", "rating", "ts", "title", "genres"
    )
