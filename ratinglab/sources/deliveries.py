"""Parsing of delivered text lines into typed rows.

Deliveries arrive as one row per physical line with its file name, line
number and arrival time. A file can be delivered more than once under the
same name and line numbers; a delivered line is identified by
``(source_file, line_no)`` and only its first arrival counts.

All parsing is native Spark string and array expressions, so it runs inside
code generation on the executors; nothing is parsed row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions import is_on_scale

LINE_KEY = ("source_file", "line_no")

REASON_EMPTY = "empty"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"
REASON_OFF_SCALE = "off_scale"

_WS = r"^\s+|\s+$"


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(c)


def first_arrival(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: the earliest delivery of that line.

    A grouped ``min`` over a struct ordered by arrival time; the key has one
    group per physical line, so no group is large.
    """
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.min(F.struct("received_at", "line")).alias("_first"))
        .select(*LINE_KEY, F.col("_first.received_at").alias("received_at"), F.col("_first.line").alias("line"))
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Validate and parse ``user_id::movie_id::rating::ts`` lines.

    Returns every input row with the parsed ``user_id, movie_id, rating, ts``
    and ``reason``: null for a valid line, else the first failed rule
    (empty, field_count, bad_number, off_scale).
    """
    fields = F.transform(F.split(strip_one_cr("line"), "::", -1), lambda f: F.regexp_replace(f, _WS, ""))
    # Each function below gets values, so nothing is computed anew wherever it is used. As parsing is a
    # generator of one row, a filter on its columns doesn't repeat it either.
    parsed = F.transform(F.transform(F.array(fields), _typed), _checked)
    rows = lines.select("*", F.inline_outer(parsed))
    values = (F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in ("user_id", "movie_id", "rating", "ts"))
    return rows.select(*lines.columns, *values, "reason")


def _typed(fields: Column) -> Column:
    """The fields with their values as numbers, null where they are none."""
    user, movie, rating, ts = (F.get(fields, i) for i in range(4))
    return F.struct(
        fields.alias("fields"),
        user.try_cast("bigint").alias("user_id"),
        movie.try_cast("bigint").alias("movie_id"),
        rating.try_cast("double").alias("rating"),
        ts.try_cast("bigint").alias("ts"),
    )


def _checked(line: Column) -> Column:
    """The values of a line and the first rule that it breaks."""
    fields, n = line["fields"], F.size(line["fields"])
    digits = r"^[0-9]+$"
    numbers_ok = F.lit(True)
    for i, (name, form) in enumerate((("user_id", digits), ("movie_id", digits), ("rating", r"^[0-9]+(\.[0-9]+)?$"), ("ts", digits))):
        numbers_ok &= line[name].isNotNull() & F.get(fields, F.lit(i)).rlike(form)
    reason = (
        F.when((n == 1) & (F.get(fields, F.lit(0)) == ""), F.lit(REASON_EMPTY))
        .when(n != 4, F.lit(REASON_FIELD_COUNT))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
        .when(~is_on_scale(line["rating"]), F.lit(REASON_OFF_SCALE))
    )
    return F.struct(*(line[name].alias(name) for name in ("user_id", "movie_id", "rating", "ts")), reason.alias("reason"))


def valid_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *LINE_KEY, "user_id", "movie_id", "rating", "ts"
    )


def invalid_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Split ``movie_id::title::genres`` lines into exactly three fields.

    The split stops at the second '::', so surplus separators stay inside
    genres; missing fields are ''. ``keep`` is true when the trimmed first
    field is a base-10 integer that fits 64 bits. Title and genres are not
    trimmed.
    """
    text = strip_one_cr("line")
    parts = F.split(text, "::", 3)
    first = F.regexp_replace(F.get(parts, 0), _WS, "")
    movie_v = first.try_cast("bigint")
    keep = first.rlike(r"^[+-]?[0-9]+$") & movie_v.isNotNull()
    return lines.select(
        "*",
        F.when(keep, movie_v).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
        keep.alias("keep"),
    )
