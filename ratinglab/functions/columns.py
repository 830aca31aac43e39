"""Column expressions: time, titles, genre tags, folds and validity rules.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre names of the catalogue after cleaning ('-' removed), in the order
# used for indicator columns, followed by the label for movies with no genre.
GENRE_VOCABULARY = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "FilmNoir", "Horror", "IMAX",
    "Musical", "Mystery", "Romance", "SciFi", "Thriller", "War", "Western",
    "NoGenre",
)

# Catalogue marker for a movie without genres, and the tag it becomes.
NO_GENRE_MARKER = "(no genres listed)"
NO_GENRE_TAG = "NoGenre"

# Valid star ratings: half stars from 0.5 to 5.
RATING_SCALE = tuple(i / 2 for i in range(1, 11))

# Shrinkage penalties swept when tuning: 0 to 10 in steps of 0.25.
PENALTY_GRID = tuple(i / 4 for i in range(41))

FOLD_TRAIN = "train"
FOLD_TEST = "test"
FOLD_VALIDATION = "validation"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_year(ts: Column | str) -> Column:
    """Calendar year of epoch seconds in UTC, whatever the session time zone.

    The day number is taken first, so no time-zone conversion is involved.
    """
    day = F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(day))


def rated_at(ts: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(_col(ts))


def release_year(title: Column | str) -> Column:
    """Four digits in the brackets that end the title exactly, else null.

    ``\\z`` anchors at the very end, so a trailing space or line break after
    the bracket gives null; earlier bracketed groups are ignored.
    """
    digits = F.regexp_extract(_col(title), r"\(([0-9]{4})\)\z", 1)
    return F.when(digits != "", digits.cast("int"))


def clean_tags(genres: Column | str) -> Column:
    """Pipe-separated genres as a sorted array of distinct cleaned tags.

    Each part is trimmed of white space and loses every '-', the no-genre
    marker becomes ``NoGenre`` and empty parts are dropped. Case is kept and
    the sort is by code point. A null input gives null; '' gives [].
    """
    parts = F.split(_col(genres), r"\|", -1)
    cleaned = F.transform(
        parts,
        lambda p: F.regexp_replace(F.regexp_replace(p, r"^\s+|\s+$", ""), "-", ""),
    )
    renamed = F.transform(
        cleaned, lambda p: F.when(p == NO_GENRE_MARKER, F.lit(NO_GENRE_TAG)).otherwise(p)
    )
    kept = F.filter(renamed, lambda p: p != "")
    return F.array_sort(F.array_distinct(kept))


def tagset_of(tags: Column | str) -> Column:
    """The whole combination of tags as one key: tags joined with '|'."""
    return F.array_join(_col(tags), "|")


def fixed_fold(ts: Column | str) -> Column:
    """Deterministic fold from the rating time.

    validation when ts mod 50 < 5, test when 5 <= ts mod 50 < 14, else train:
    about 10/18/72 percent, stable for a row whatever the partitioning.
    """
    m = F.pmod(_col(ts), F.lit(50))
    return (
        F.when(m < 5, F.lit(FOLD_VALIDATION))
        .when(m < 14, F.lit(FOLD_TEST))
        .otherwise(F.lit(FOLD_TRAIN))
    )


def is_on_scale(rating: Column | str) -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0."""
    r = _col(rating)
    doubled = r * 2
    return r.between(0.5, 5.0) & (doubled == F.floor(doubled))


def row_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """Seeded 64-bit hash of a row: a reproducible pseudo-random order key."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(c) for c in cols])
