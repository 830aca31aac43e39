"""Delivery jobs: parse delivered lines, quarantine the bad ones, upsert the rest.

Tables written under the warehouse folder:

* ``ingested_ratings``   valid delivered ratings, appended once per line
* ``quarantine``         invalid delivered rating lines with a reason
* ``movie_deliveries``   kept catalogue lines; ``movie_rejects`` the others
* ``catalogue``          the movie catalogue after the upsert
* ``ratings_current``    one current rating per (user, movie) after the upsert
* ``partner_ratings``    lines of files that are delivered again, by delivery

Appends are keyed by ``(source_file, line_no)``: a re-run, or a file
delivered again, adds nothing that is already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.file_versions import latest_deliveries, load_deliveries, stored_rows
from ratinglab.operators.merge import merge_catalogue, merge_ratings
from ratinglab.plans import inputs
from ratinglab.plans.records import read_if_exists
from ratinglab.sources import deliveries, tables
from ratinglab.workspace import run_folder
from ratinglab.sources.deliveries import LINE_KEY


def append_new(spark: SparkSession, rows: DataFrame, path: str, key=LINE_KEY) -> None:
    """Append the rows whose key is not yet in the table at ``path``."""
    existing = read_if_exists(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(*key), list(key), "left_anti")
    rows.write.mode("append").parquet(path)


def ingest_rating_deliveries(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> None:
    """Parse first arrivals, append valid rows to ``table`` and invalid ones to ``quarantine``."""
    parsed = deliveries.parse_rating_lines(deliveries.first_arrival(lines)).persist()
    try:
        append_new(spark, deliveries.valid_ratings(parsed), table)
        append_new(spark, deliveries.invalid_ratings(parsed), quarantine)
    finally:
        parsed.unpersist()


def _ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store what is new in the delivered rating lines and return all of them, parsed."""
    table = inputs.output_dir(spark, source_dir, "ingested_ratings")
    quarantine = inputs.output_dir(spark, source_dir, "quarantine")
    lines = tables.rating_lines(spark, source_dir)
    ingest_rating_deliveries(spark, lines, table, quarantine)
    return deliveries.parse_rating_lines(deliveries.first_arrival(lines))


def ingest_rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid delivered ratings, one row per delivered line; new ones are stored."""
    parsed = deliveries.valid_ratings(_ingest(spark, source_dir))
    return parsed.select(*LINE_KEY, "user_id", "movie_id", "rating", "ts")


def quarantine_rating_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid delivered rating lines with the first rule each one breaks; new ones are stored."""
    return deliveries.invalid_ratings(_ingest(spark, source_dir)).select(*LINE_KEY, "line", "reason")


def load_redelivered(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to date with delivered files, and return what the latest deliveries of ``lines`` hold.

    Every line has its parsed values or the ``reason`` why it is invalid.
    """
    columns = [*LINE_KEY, "received_at", "line", "user_id", "movie_id", "rating", "ts", "reason"]
    load_deliveries(lines, table, lambda new: deliveries.parse_rating_lines(new).select(columns))
    return stored_rows(spark, table, latest_deliveries(lines))


def rating_lines_redelivered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ratings of partners' files, each file counting once, as last delivered."""
    lines = tables.read_table(spark, source_dir, "rating_file_deliveries")
    rows = load_redelivered(spark, lines, inputs.output_dir(spark, source_dir, "partner_ratings"))
    return rows.where("reason IS NULL").select(*LINE_KEY, "received_at", "user_id", "movie_id", "rating", "ts")


# First arrival of each delivered line, its text without one trailing CR,
# and its fields split at '::' and trimmed.
_RATING_LINES_CTE = r"""
l AS (SELECT source_file, line_no, arg_min(line, received_at) AS line, min(received_at) AS received_at
      FROM rating_lines GROUP BY source_file, line_no),
c AS (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text FROM l),
f AS (SELECT *, list_transform(string_split(text, '::'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fs FROM c),
v AS (
  SELECT *,
    CASE WHEN regexp_replace(text, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
         WHEN len(fs) <> 4 THEN 'field_count'
         WHEN NOT (regexp_full_match(fs[1], '[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(fs[2], '[0-9]+') AND TRY_CAST(fs[2] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(fs[3], '[0-9]+(\.[0-9]+)?')
                   AND regexp_full_match(fs[4], '[0-9]+') AND TRY_CAST(fs[4] AS BIGINT) IS NOT NULL)
           THEN 'bad_number'
         WHEN NOT (CAST(fs[3] AS DOUBLE) BETWEEN 0.5 AND 5
                   AND CAST(fs[3] AS DOUBLE) * 2 = floor(CAST(fs[3] AS DOUBLE) * 2)) THEN 'off_scale'
    END AS reason
  FROM f),
ok AS (SELECT source_file, line_no, received_at, CAST(fs[1] AS BIGINT) AS user_id, CAST(fs[2] AS BIGINT) AS movie_id,
              CAST(fs[3] AS DOUBLE) AS rating, CAST(fs[4] AS BIGINT) AS ts
       FROM v WHERE reason IS NULL)"""

INGEST_RATING_LINES_SQL = (
    "WITH " + _RATING_LINES_CTE + "\nSELECT source_file, line_no, user_id, movie_id, rating, ts FROM ok"
)

# Lines of each file's last delivery, in place of first arrivals.
RATING_LINES_REDELIVERED_SQL = (
    "WITH l AS (SELECT * FROM rating_file_deliveries"
    + " QUALIFY received_at = max(received_at) OVER (PARTITION BY source_file)),"
    + _RATING_LINES_CTE.split("GROUP BY source_file, line_no),")[1]
    + "\nSELECT source_file, line_no, received_at, user_id, movie_id, rating, ts FROM ok"
)

QUARANTINE_RATING_LINES_SQL = (
    "WITH " + _RATING_LINES_CTE + "\nSELECT source_file, line_no, line, reason FROM v WHERE reason IS NOT NULL"
)


def _kept_movies(parsed: DataFrame) -> DataFrame:
    return parsed.where("keep").select(*LINE_KEY, "received_at", "movie_id", "title", "genres")


def ingest_movie_deliveries(spark: SparkSession, lines: DataFrame, kept_path: str, rejects_path: str) -> None:
    """Split first arrivals of catalogue lines; store kept rows and set the rest aside."""
    parsed = deliveries.parse_movie_lines(deliveries.first_arrival(lines)).persist()
    try:
        append_new(spark, _kept_movies(parsed), kept_path)
        append_new(spark, parsed.where(~F.col("keep")).select(*LINE_KEY, "received_at", "line"), rejects_path)
    finally:
        parsed.unpersist()


def _movie_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store what is new in the delivered catalogue lines and return all that are kept."""
    kept = inputs.output_dir(spark, source_dir, "movie_deliveries")
    rejects = inputs.output_dir(spark, source_dir, "movie_rejects")
    lines = tables.movie_lines(spark, source_dir)
    ingest_movie_deliveries(spark, lines, kept, rejects)
    return _kept_movies(deliveries.parse_movie_lines(deliveries.first_arrival(lines)))


def ingest_movie_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered catalogue lines split into movie_id, title and genres."""
    return _movie_deliveries(spark, source_dir).select(
        *LINE_KEY, "received_at", "movie_id", "title", "genres"
    )


_MOVIE_LINES_CTE = r"""
l AS (SELECT source_file, line_no, arg_min(line, received_at) AS line, min(received_at) AS received_at
      FROM movie_lines GROUP BY source_file, line_no),
c AS (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text FROM l),
s AS (SELECT *, strpos(text, '::') AS p1 FROM c),
s2 AS (SELECT *, CASE WHEN p1 = 0 THEN text ELSE substr(text, 1, p1 - 1) END AS f1,
                 CASE WHEN p1 = 0 THEN NULL ELSE substr(text, p1 + 2) END AS rest FROM s),
s3 AS (SELECT *, CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
                      ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
                 CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
                      ELSE substr(rest, strpos(rest, '::') + 2) END AS genres,
                 regexp_replace(f1, '^\s+|\s+$', '', 'g') AS id_text FROM s2),
kept AS (SELECT source_file, line_no, received_at, CAST(id_text AS BIGINT) AS movie_id, title, genres
         FROM s3 WHERE regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL)"""

INGEST_MOVIE_LINES_SQL = (
    "WITH " + _MOVIE_LINES_CTE + "\nSELECT source_file, line_no, received_at, movie_id, title, genres FROM kept"
)


def merge_movie_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue with each movie's latest delivered title and genres, written as a table."""
    merged = merge_catalogue(tables.movies(spark, source_dir), _movie_deliveries(spark, source_dir))
    path = run_folder(inputs.output_dir(spark, source_dir, "catalogue"))
    merged.write.parquet(path)
    return spark.read.parquet(path)


MERGE_MOVIE_CATALOGUE_SQL = (
    "WITH "
    + _MOVIE_LINES_CTE
    + """,
u AS (SELECT movie_id, title, genres, NULL::VARCHAR AS updated_from, 0 AS pri, NULL::TIMESTAMP AS ra,
             NULL::VARCHAR AS sf, NULL::BIGINT AS ln FROM movies
      UNION ALL
      SELECT movie_id, title, genres, source_file, 1, received_at, source_file, line_no FROM kept),
w AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY pri DESC, ra DESC, sf DESC, ln DESC) AS rn FROM u)
SELECT movie_id, title, genres, updated_from FROM w WHERE rn = 1"""
)


def merge_rating_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating log with valid deliveries folded in, one rating per (user, movie)."""
    lines = deliveries.first_arrival(tables.rating_lines(spark, source_dir))
    delivered = deliveries.parse_rating_lines(lines).where(F.col("reason").isNull())
    merged = merge_ratings(inputs.usable(spark, source_dir), delivered)
    path = run_folder(inputs.output_dir(spark, source_dir, "ratings_current"))
    merged.write.parquet(path)
    return spark.read.parquet(path)


MERGE_RATING_DELIVERIES_SQL = (
    "WITH "
    + _RATING_LINES_CTE
    + """,
u AS (SELECT user_id, movie_id, rating, ts, 0 AS pri, NULL::TIMESTAMP AS ra, NULL::VARCHAR AS sf, NULL::BIGINT AS ln
      FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
      UNION ALL
      SELECT user_id, movie_id, rating, ts, 1, received_at, source_file, line_no FROM ok),
w AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY ts DESC, pri DESC, ra DESC, sf DESC, ln DESC, rating DESC) AS rn FROM u)
SELECT user_id, movie_id, rating, ts FROM w WHERE rn = 1"""
)

# Count and mean rating per movie over the valid delivered lines.
MOVIE_RATING_TOTALS_SQL = (
    "WITH "
    + _RATING_LINES_CTE
    + "\nSELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ok GROUP BY movie_id"
)
