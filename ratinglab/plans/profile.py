"""Profiling and data-quality jobs over the whole rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import is_on_scale, release_year, utc_year
from ratinglab.operators.quantiles import column_summaries
from ratinglab.plans.sql_fragments import MOVIE_ATTRIBUTES_CTE, UTC_YEAR_EXPR
from ratinglab.sources import tables
from ratinglab.sources.tables import RATING_COLUMNS

ON_SCALE_SQL = "(rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))"


def ratings_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and, per column in table order, its type, nulls and distinct values.

    One aggregate computes every count; Spark expands the four exact distinct
    counts into one shuffle keyed by (column, value).
    """
    ratings = tables.ratings(spark, source_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in ratings.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    row = ratings.agg(*aggs)
    parts = ", ".join(
        f"{i}, '{c}', '{t}', n_rows, `{c}__null`, `{c}__distinct`"
        for i, (c, t) in enumerate(ratings.dtypes, start=1)
    )
    return row.selectExpr(
        f"stack({len(ratings.columns)}, {parts}) AS (position, column_name, data_type, n_rows, n_null, n_distinct)"
    ).selectExpr(
        "CAST(position AS INT) AS position", "column_name", "data_type", "n_rows", "n_null", "n_distinct"
    )


RATINGS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
    f"count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct FROM ratings"
    for i, (c, t) in enumerate(
        [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"), ("ts", "bigint")], start=1
    )
)


def rating_column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extremes, interpolated quartiles, mean and nulls of each numeric rating column, from two passes."""
    found = column_summaries(tables.ratings(spark, source_dir), RATING_COLUMNS, [0.25, 0.5, 0.75])
    rows = [(c, x.low, *x.quantiles[:2], x.mean, x.quantiles[2], x.high, x.nulls) for c, x in found.items()]
    numbers = ", ".join(f"{c} DOUBLE" for c in ("min_value", "q1", "median", "mean_value", "q3", "max_value"))
    return spark.createDataFrame(rows, f"column_name STRING, {numbers}, n_null BIGINT")


RATING_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean_value, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, count(*) - count({c}) AS n_null FROM ratings"
    for c in RATING_COLUMNS
)

QUALITY_ISSUES = (
    "null_rating",
    "off_scale_rating",
    "null_ts",
    "unknown_movie",
    "repeated_row",
    "rerated_pair",
    "before_release",
)


def rating_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven defect counts of the rating log, one row per issue.

    Row-level defects come from one pass over ratings left-joined to the
    catalogue's release years. Repeats and re-ratings come from the distinct
    rows grouped by (user, movie): two aggregations on keys that spread the
    hot movie across tasks.
    """
    ratings = tables.ratings(spark, source_dir)
    years = tables.movies(spark, source_dir).select(
        "movie_id", release_year("title").alias("_year"), F.lit(True).alias("_known")
    )
    rows = ratings.join(years, "movie_id", "left")
    row_level = rows.agg(
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~is_on_scale("rating"), 1)).alias("off_scale_rating"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_movie"),
        F.count(F.when(utc_year("ts") < F.col("_year"), 1)).alias("before_release"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("_copies"))
    pairs = distinct_rows.groupBy("user_id", "movie_id").agg(F.count("*").alias("_versions"))
    repeats = distinct_rows.agg(F.sum(F.col("_copies") - 1).alias("repeated_row"))
    rerated = pairs.agg(F.count(F.when(F.col("_versions") >= 2, 1)).alias("rerated_pair"))
    combined = row_level.withColumn("repeated_row", repeats.scalar()).withColumn("rerated_pair", rerated.scalar())
    parts = ", ".join(f"'{k}', CAST(coalesce({k}, 0) AS BIGINT)" for k in QUALITY_ISSUES)
    return combined.selectExpr(f"stack({len(QUALITY_ISSUES)}, {parts}) AS (issue, n_rows)")


RATING_QUALITY_AUDIT_SQL = (
    "WITH "
    + MOVIE_ATTRIBUTES_CTE
    + f""",
j AS (SELECT r.*, m.year_released, m.movie_id IS NOT NULL AS known FROM ratings r LEFT JOIN m ON r.movie_id = m.movie_id),
d AS (SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM ratings GROUP BY ALL),
p AS (SELECT user_id, movie_id, count(*) AS versions FROM d GROUP BY ALL)
SELECT 'null_rating' AS issue, count(*) FILTER (WHERE rating IS NULL) AS n_rows FROM j
UNION ALL SELECT 'off_scale_rating', count(*) FILTER (WHERE rating IS NOT NULL AND NOT {ON_SCALE_SQL}) FROM j
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM j
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE NOT known) FROM j
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM d
UNION ALL SELECT 'rerated_pair', count(*) FILTER (WHERE versions >= 2) FROM p
UNION ALL SELECT 'before_release', count(*) FILTER (WHERE {UTC_YEAR_EXPR} < year_released) FROM j"""
)


def distinct_users_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies of the rating log."""
    ratings = tables.ratings(spark, source_dir)
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


DISTINCT_USERS_MOVIES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM ratings"""


def ratings_without_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their counts and time span.

    Ratings are aggregated per movie first; only that table meets the catalogue
    in an anti join.
    """
    per_movie = tables.ratings(spark, source_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_movie.join(tables.movies(spark, source_dir).select("movie_id"), "movie_id", "left_anti")


RATINGS_WITHOUT_CATALOGUE_SQL = """
SELECT movie_id, count(*) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie: ratings, distinct raters, mean, least and greatest rating.

    The first aggregation is keyed by (movie, user), which spreads a hot
    movie over all tasks; the second reduces one row per rater per movie.
    """
    rated = tables.ratings(spark, source_dir).where(F.col("rating").isNotNull())
    per_pair = rated.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("rating").alias("_sum"),
        F.min("rating").alias("_min"),
        F.max("rating").alias("_max"),
    )
    return per_pair.groupBy("movie_id").agg(
        F.sum("_n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
        F.min("_min").alias("min_rating"),
        F.max("_max").alias("max_rating"),
    )


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""


ACTIVITY_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_user_activity_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of ratings per user, with the exact user count.

    ``percentile_approx`` keeps a bounded sketch per task (rank error about
    1 / accuracy), so the cost does not grow with the number of users.
    """
    rated = tables.ratings(spark, source_dir).where(F.col("rating").isNotNull())
    per_user = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"))
    summary = per_user.agg(
        F.percentile_approx("n_rated", list(ACTIVITY_PROBS), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n_users"),
    )
    probs = "array(" + ", ".join(f"CAST({p!r} AS DOUBLE)" for p in ACTIVITY_PROBS) + ")"
    return summary.selectExpr(
        f"inline(zip_with({probs}, _values, (p, v) -> named_struct('p', p, 'value', CAST(v AS BIGINT))))",
        "n_users",
    )


#: Sketches of 2**14 registers are off by about 0.8 percent.
SKETCH_REGISTERS_LOG2 = 14


def approx_distinct_raters_per_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie, with the exact row count.

    Each task keeps one sketch per movie it sees, so the hot movie costs a sketch,
    not its raters. A sketch of few raters lists them, and takes only their room.
    """
    raters = F.hll_sketch_agg("user_id", F.lit(SKETCH_REGISTERS_LOG2))
    return tables.ratings(spark, source_dir).groupBy("movie_id").agg(
        F.hll_sketch_estimate(raters).alias("n_users_est"), F.count("*").alias("n_ratings")
    )


def dedupe_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating log without exact repeated rows (nulls equal nulls)."""
    return tables.ratings(spark, source_dir).dropDuplicates(list(RATING_COLUMNS))


DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"
