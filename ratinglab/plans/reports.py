"""Report jobs over the train fold of the fixed rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import FOLD_TEST, FOLD_TRAIN, FOLD_VALIDATION, fixed_fold
from ratinglab.operators import reports
from ratinglab.plans import inputs
from ratinglab.plans.sql_fragments import FOLDED_FEATURES_CTE, UTC_YEAR_EXPR
from ratinglab.sources import tables

_TRAIN_WITH_MOVIES = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + ",\n"
    + "t AS (SELECT r0.* FROM r0 WHERE fold = 'train')"
)


def _train(spark, source_dir):
    return inputs.train_rows(spark, source_dir)


def ratings_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training ratings per genre tag, largest first."""
    return reports.ratings_per_tag(_train(spark, source_dir), tables.movies(spark, source_dir))


RATINGS_PER_GENRE_SQL = (
    _TRAIN_WITH_MOVIES
    + """,
c AS (SELECT tag, count(*) AS n_ratings
      FROM (SELECT unnest(m.tags) AS tag FROM t JOIN m ON t.movie_id = m.movie_id)
      GROUP BY tag)
SELECT tag, n_ratings, CAST(row_number() OVER (ORDER BY n_ratings DESC, tag) AS INTEGER) AS position FROM c"""
)


def mean_rating_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average training rating per genre tag, highest first."""
    return reports.mean_by_tag(_train(spark, source_dir), tables.movies(spark, source_dir))


MEAN_RATING_PER_GENRE_SQL = (
    _TRAIN_WITH_MOVIES
    + """,
c AS (SELECT tag, avg(rating) AS mean_rating, count(*) AS n_ratings
      FROM (SELECT t.rating, unnest(m.tags) AS tag FROM t JOIN m ON t.movie_id = m.movie_id)
      GROUP BY tag)
SELECT tag, mean_rating, n_ratings,
       CAST(row_number() OVER (ORDER BY mean_rating DESC, tag) AS INTEGER) AS position FROM c"""
)


def mean_rating_by_age_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average training rating in 20 equal-width bins of movie age at rating time."""
    return reports.mean_by_age_bin(_train(spark, source_dir), tables.movies(spark, source_dir))


MEAN_RATING_BY_AGE_BIN_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """,
a AS (SELECT year_diff, rating FROM r WHERE fold = 'train' AND year_diff IS NOT NULL),
b AS (SELECT min(year_diff) AS lo, max(year_diff) AS hi FROM a),
x AS (SELECT CAST(CASE WHEN hi = lo THEN 1
                       ELSE greatest(1, ceil((year_diff - lo) * 20 / (hi - lo))) END AS INTEGER) AS bin,
             rating, lo, hi
      FROM a CROSS JOIN b)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 20) AS bin_lo, lo + bin * ((hi - lo) / 20) AS bin_hi,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM x GROUP BY bin, lo, hi"""
)


def ratings_per_rating_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training ratings per UTC calendar year of rating."""
    return reports.by_rating_year(_train(spark, source_dir)).select("year_rated", "n_ratings")


RATINGS_PER_RATING_YEAR_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + f"""
SELECT {UTC_YEAR_EXPR} AS year_rated, count(*) AS n_ratings FROM r WHERE fold = 'train' GROUP BY 1"""
)


def mean_rating_per_rating_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average training rating per UTC calendar year of rating."""
    return reports.by_rating_year(_train(spark, source_dir)).select("year_rated", "mean_rating", "n_ratings")


MEAN_RATING_PER_RATING_YEAR_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + f"""
SELECT {UTC_YEAR_EXPR} AS year_rated, avg(rating) AS mean_rating, count(*) AS n_ratings
FROM r WHERE fold = 'train' GROUP BY 1"""
)


def movies_per_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rated movies per release year in the train fold."""
    out = reports.by_release_year(_train(spark, source_dir), tables.movies(spark, source_dir))
    return out.select("year_released", "n_movies")


MOVIES_PER_RELEASE_YEAR_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """
SELECT year_released, count(DISTINCT movie_id) AS n_movies FROM r WHERE fold = 'train' GROUP BY 1"""
)


def ratings_per_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training ratings per movie release year."""
    out = reports.by_release_year(_train(spark, source_dir), tables.movies(spark, source_dir))
    return out.select("year_released", "n_ratings")


RATINGS_PER_RELEASE_YEAR_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """
SELECT year_released, count(*) AS n_ratings FROM r WHERE fold = 'train' GROUP BY 1"""
)


def mean_rating_per_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average training rating per movie release year."""
    out = reports.by_release_year(_train(spark, source_dir), tables.movies(spark, source_dir))
    return out.select("year_released", "mean_rating", "n_ratings")


MEAN_RATING_PER_RELEASE_YEAR_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """
SELECT year_released, avg(rating) AS mean_rating, count(*) AS n_ratings FROM r WHERE fold = 'train' GROUP BY 1"""
)


def rating_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of each rating value in the train fold."""
    return reports.rating_distribution(_train(spark, source_dir))


RATING_VALUE_DISTRIBUTION_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM r WHERE fold = 'train' GROUP BY rating"""
)


def user_activity_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per number of training ratings, most common level first."""
    return reports.activity_frequency(_train(spark, source_dir))


USER_ACTIVITY_FREQUENCY_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """,
u AS (SELECT user_id, count(*) AS n_rated FROM r WHERE fold = 'train' GROUP BY user_id),
f AS (SELECT n_rated, count(*) AS n_users FROM u GROUP BY n_rated)
SELECT n_rated, n_users, CAST(row_number() OVER (ORDER BY n_users DESC, n_rated) AS INTEGER) AS position FROM f"""
)


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extremes, quartiles and mean of training ratings per user."""
    return reports.activity_summary(_train(spark, source_dir))


USER_ACTIVITY_SUMMARY_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """,
u AS (SELECT user_id, count(*) AS n_rated FROM r WHERE fold = 'train' GROUP BY user_id)
SELECT count(*) AS n_users, CAST(min(n_rated) AS DOUBLE) AS min_rated,
       quantile_cont(n_rated, 0.25) AS q1, quantile_cont(n_rated, 0.5) AS median,
       avg(n_rated) AS mean_rated, quantile_cont(n_rated, 0.75) AS q3, CAST(max(n_rated) AS DOUBLE) AS max_rated
FROM u"""
)


def user_activity_histogram(spark: SparkSession, source_dir: str, lo: int = 0, hi: int = 150) -> DataFrame:
    """Users per number of training ratings, unit-width bins within [lo, hi]."""
    return reports.activity_histogram(_train(spark, source_dir), lo, hi)


USER_ACTIVITY_HISTOGRAM_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """,
u AS (SELECT user_id, count(*) AS n_rated FROM r WHERE fold = 'train' GROUP BY user_id)
SELECT n_rated, count(*) AS n_users FROM u WHERE n_rated BETWEEN 0 AND 150 GROUP BY n_rated"""
)


def sampled_user_means(spark: SparkSession, source_dir: str, n: int = 200, seed: int = 1) -> DataFrame:
    """Mean training rating of 200 seeded-random users, ranked."""
    return reports.sampled_user_means(_train(spark, source_dir), n, seed)


def holdout_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows whose user or movie has no training row, per held-out fold.

    The distinct training users and movies are flagged and left-joined to the
    held-out rows, so each check is one equi-join and one grouped count.
    """
    rows = inputs.usable(spark, source_dir).withColumn("fold", fixed_fold("ts"))
    train = rows.where(F.col("fold") == FOLD_TRAIN)
    users = train.select("user_id").distinct().withColumn("_seen_user", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("_seen_movie", F.lit(True))
    held = rows.where(F.col("fold").isin(FOLD_TEST, FOLD_VALIDATION))
    flagged = held.join(users, "user_id", "left").join(movies, "movie_id", "left")
    unseen_user = F.col("_seen_user").isNull()
    unseen_movie = F.col("_seen_movie").isNull()
    return flagged.groupBy("fold").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(unseen_user, 1)).alias("n_unseen_user"),
        F.count(F.when(unseen_movie, 1)).alias("n_unseen_movie"),
        F.count(F.when(unseen_user | unseen_movie, 1)).alias("n_unseen_any"),
    )


HOLDOUT_COVERAGE_REPORT_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """,
tu AS (SELECT DISTINCT user_id FROM r WHERE fold = 'train'),
tm AS (SELECT DISTINCT movie_id FROM r WHERE fold = 'train'),
h AS (SELECT r.fold, tu.user_id IS NULL AS uu, tm.movie_id IS NULL AS um
      FROM r LEFT JOIN tu ON r.user_id = tu.user_id LEFT JOIN tm ON r.movie_id = tm.movie_id
      WHERE r.fold IN ('test', 'validation'))
SELECT fold, count(*) AS n_rows, count(*) FILTER (WHERE uu) AS n_unseen_user,
       count(*) FILTER (WHERE um) AS n_unseen_movie, count(*) FILTER (WHERE uu OR um) AS n_unseen_any
FROM h GROUP BY fold"""
)


def movie_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings and mean rating per movie and UTC rating year, over all usable ratings.

    The trend behind a movie's reception: one aggregation keyed by (movie,
    year), combined map-side, so a movie holding a tenth of the log costs one
    partial row per task and year.
    """
    rows = inputs.usable(spark, source_dir)
    return reports.by_movie_and_year(rows)


MOVIE_RATING_HISTORY_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + f"""
SELECT movie_id, {UTC_YEAR_EXPR} AS year_rated, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM r GROUP BY movie_id, year_rated"""
)
