"""Movie attributes and rating features.

Titles and genre lists are parsed once per movie, on the small catalogue side,
and only then joined to the rating log. The join is a plain equi-join on
``movie_id``: Spark broadcasts the catalogue when its measured size is under
the broadcast threshold, and otherwise shuffles both sides, with adaptive
execution splitting the partition of a hot movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions import (
    GENRE_VOCABULARY,
    clean_tags,
    rated_at,
    release_year,
    tagset_of,
    utc_year,
)


def movie_attributes(movies: DataFrame) -> DataFrame:
    """Per movie: title, release year, cleaned tags and the genre-set key."""
    return (
        movies.select("movie_id", "title", "genres")
        .withColumn("year_released", release_year("title"))
        .withColumn("tags", clean_tags("genres"))
        .withColumn("tagset", tagset_of("tags"))
    )


def movie_tagsets(movies: DataFrame) -> DataFrame:
    """Per movie: tags, tagset and the number of tags."""
    return movie_attributes(movies).select(
        "movie_id", "tags", "tagset", F.size("tags").cast("int").alias("n_tags")
    )


def movie_release_years(movies: DataFrame) -> DataFrame:
    return movie_attributes(movies).select("movie_id", "title", "year_released")


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its movie's title and genres (null when unknown)."""
    return ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres"
    )


def with_movie_attributes(ratings: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Ratings with chosen per-movie attributes attached by a left join."""
    attrs = movie_attributes(movies).select("movie_id", *columns)
    return ratings.join(attrs, "movie_id", "left")


def rating_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Time and genre features of every rating, repeats included."""
    joined = with_movie_attributes(ratings, movies, "year_released", "tags", "tagset")
    year_rated = utc_year("ts")
    return joined.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        rated_at("ts").alias("rated_at"),
        year_rated.alias("year_rated"),
        F.col("year_released"),
        (year_rated - F.col("year_released")).cast("int").alias("year_diff"),
        "tags",
        "tagset",
    )


def ratings_by_tag(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rating and tag; a movie without tags (or unknown) gives one null tag."""
    joined = with_movie_attributes(ratings, movies, "tags")
    return joined.select(
        "user_id", "movie_id", "rating", "ts", F.explode_outer("tags").alias("tag")
    )


def genre_indicators(ratings: DataFrame, movies: DataFrame, vocabulary=GENRE_VOCABULARY) -> DataFrame:
    """One 0/1 column per vocabulary tag on every rating.

    The columns are fixed by the vocabulary, not by the rows, so every fold
    gets the same schema. Indicators are computed per movie before the join.
    """
    tags = movie_attributes(movies).select("movie_id", "tags")
    indicators = tags.select(
        "movie_id",
        *[F.array_contains("tags", t).cast("int").alias(t) for t in vocabulary],
    )
    joined = ratings.join(indicators, "movie_id", "left")
    return joined.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        *[F.coalesce(F.col(t), F.lit(0)).cast("int").alias(t) for t in vocabulary],
    )


def genre_vocabulary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct tags among rated catalogue movies, with how many movies carry each."""
    rated = ratings.select("movie_id").distinct()
    tagged = movie_attributes(movies).select("movie_id", "tags").join(rated, "movie_id", "left_semi")
    return (
        tagged.select("movie_id", F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("n_movies"))
    )


def movie_counts(ratings: DataFrame) -> DataFrame:
    """Rows per movie. Partial aggregation keeps a hot movie to one row per task."""
    return ratings.groupBy("movie_id").agg(F.count("*").alias("movie_n_ratings"))


def with_movie_count(ratings: DataFrame) -> DataFrame:
    """Every rating with its movie's row count.

    Aggregate-then-join rather than a window over ``movie_id``: a window would
    put every row of the hot movie into one task, while the aggregate is
    combined map-side and the join back is broadcast or skew-split.
    """
    return ratings.join(movie_counts(ratings), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "movie_n_ratings"
    )
