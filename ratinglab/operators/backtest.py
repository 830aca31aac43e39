"""Backtest of the sequential effects model: fit on all earlier years, predict each year.

All years are fitted together. The movie biases of every year come from sums per
movie and year. Each rating then takes its movie's biases of its own and all later
years along to its user, once and as one list. There the user's biases of every
year are fitted, and all that the genre-set biases and the errors need is added up
per genre set and year, so no rating is shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.batches import ranges, whole_groups
from ratinglab.workspace import ensure_checkpoint_dir

ROWS_AT_ONCE = 1 << 16
#: Per genre set and year: the user biases of earlier ratings, then the ratings of the year that have a movie and a
#: user bias, with the sums of what these leave, of its square, and of the squared distance from the mean.
SUMS = ("users", "n_rated", "rest", "rest_squares", "off_squares")


def _as_of(table: DataFrame, years: DataFrame, sums: dict) -> DataFrame:
    """Sums per key over the rows before each year: ``table`` has ``year``, ``years`` one row per ``at``."""
    keys = [c for c in table.columns if c not in ("year", *sums)]
    earlier = table.join(F.broadcast(years.select("at")), F.col("at") > F.col("year"))
    return earlier.groupBy(*keys, "at").agg(*(F.sum(c).alias(c) for c in sums))


def _user_sums(rows: DataFrame, years: np.ndarray, mu: np.ndarray, penalty: float) -> DataFrame:
    """SUMS per ``tagset`` and ``at``, in parts, from rows in order of user.

    ``biases`` of a row are its movie's in the last of all ``years``, as many as it has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "user_id", ROWS_AT_ONCE):
            user = np.cumsum(np.diff(batch.column("user_id").to_numpy(), prepend=batch.column("user_id")[0].as_py()) != 0)
            sets = batch.column("tagset").dictionary_encode(null_encoding="encode")
            sizes = batch.column("biases").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(user)), sizes)
            at = ranges(len(years) - sizes, np.full(len(sizes), len(years)))
            off = batch.column("rating").to_numpy()[row] - mu[at]
            left = off - batch.column("biases").flatten().to_numpy()
            of_user, of_set = user[row] * len(years) + at, sets.indices.to_numpy()[row] * len(years) + at
            year = np.searchsorted(years, batch.column("year").to_numpy())[row]

            earlier = year < at
            total = (user[-1] + 1) * len(years)
            count = np.bincount(of_user[earlier], minlength=total)
            bias = np.bincount(of_user[earlier], left[earlier], total) / np.where(count, count + penalty, 1)
            rated = (year == at) & (count[of_user] > 0)
            rest, off = (left - bias[of_user])[rated], off[rated]
            total = len(sets.dictionary) * len(years)
            sums = [np.bincount(of_set[earlier], bias[of_user][earlier], total)]
            sums += [np.bincount(of_set[rated], x, total) for x in (np.ones(len(rest)), rest, rest * rest, off * off)]
            some = np.flatnonzero(np.bincount(of_set, minlength=total))
            keys = [sets.dictionary.take(pa.array(some // len(years))), pa.array(years[some % len(years)])]
            yield pa.RecordBatch.from_arrays([*keys, *(pa.array(x[some].astype(float)) for x in sums)], names=["tagset", "at", *SUMS])

    return rows.mapInArrow(run, "tagset string, at int, " + ", ".join(f"{name} double" for name in SUMS))


def yearly_backtest(rows: DataFrame, penalty: float, tagsets: DataFrame | None = None) -> DataFrame:
    """Error per ``year`` of ``rows`` (user_id, movie_id, tagset, rating, year), each predicted from earlier years.

    A prediction is the mean plus movie, user and genre-set bias, each fitted to
    what the earlier ones leave, with ``penalty`` added to its count. It is null
    if a bias is missing; a null genre set is a group of its own. Returns year,
    n_train, n_total, n_scored, rmse, and mean_rmse of predicting the mean alone
    on the same rows. There is one group per calendar year, so tables of years
    are small. Genre sets may come apart as ``tagsets``, one row per movie_id, so
    that the rows need no join for them.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    n, s = F.count("*").alias("n"), F.sum("rating").alias("s")
    shrunk = lambda total: total / (F.col("n") + F.lit(float(penalty)))

    if tagsets is None:
        tagsets = rows.select("movie_id", "tagset").distinct()
    per_movie = rows.groupBy("movie_id", "year").agg(n, s).join(tagsets, "movie_id", "left").checkpoint()
    per_year = per_movie.groupBy("year").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).checkpoint()
    occurring = per_year.select(F.col("year").alias("at"))
    means = _as_of(per_year, occurring, {"n": 0, "s": 0}).select("at", F.col("n").alias("n_train"), (F.col("s") / F.col("n")).alias("mu"))
    means = means.checkpoint()
    mean_of = {r.at: r.mu for r in means.collect()}
    years = sorted(r.at for r in occurring.collect())

    movies = _as_of(per_movie, occurring, {"n": 0, "s": 0}).join(F.broadcast(means), "at")
    movies = movies.withColumn("b_movie", shrunk(F.col("s") - F.col("n") * F.col("mu"))).checkpoint()
    # A movie has a bias in every year after its first, so its list covers the last years without a gap.
    listed = F.transform(F.sort_array(F.collect_list(F.struct("at", "b_movie"))), lambda x: x["b_movie"])
    lists = movies.groupBy("movie_id", "tagset").agg(listed.alias("biases"))

    to_come = F.size(F.filter(F.lit(years).cast("array<int>"), lambda at: at >= F.col("year")))
    known = F.least(to_come, F.size("biases"))
    own_and_later = F.when(known > 0, F.slice("biases", F.size("biases") - known + 1, known))
    sent = rows.select("user_id", "movie_id", "rating", "year").join(lists, "movie_id").select("user_id", "tagset", "rating", "year", own_and_later.alias("biases"))
    sent = sent.where("biases IS NOT NULL").repartition("user_id").sortWithinPartitions("user_id")
    mu = np.array([mean_of.get(year, np.nan) for year in years])
    sums = _user_sums(sent, np.array(years, np.int32), mu, float(penalty)).groupBy("tagset", "at")
    sums = sums.agg(*(F.sum(name).alias(name) for name in SUMS)).withColumnsRenamed({"tagset": "set", "at": "set_at"})

    by_movies = movies.groupBy("tagset", "at").agg(
        F.sum("n").alias("n"), F.sum(F.col("s") - F.col("n") * (F.col("mu") + F.col("b_movie"))).alias("left")
    )
    b_genre = shrunk(F.col("left") - F.col("users"))
    scored = by_movies.join(sums, F.col("tagset").eqNullSafe(F.col("set")) & (F.col("at") == F.col("set_at")))
    squares = F.col("rest_squares") - 2 * b_genre * F.col("rest") + F.col("n_rated") * b_genre * b_genre
    errors = scored.groupBy("at").agg(*(F.sum(x).alias(name) for name, x in (("n_scored", F.col("n_rated")), ("squares", squares), ("off", F.col("off_squares")))))
    return (
        per_year.select(F.col("year").alias("at"), F.col("n").alias("n_total"))
        .join(means, "at", "left")
        .join(errors, "at", "left")
        .select(
            F.col("at").alias("year"),
            F.coalesce("n_train", F.lit(0)).alias("n_train"),
            "n_total",
            F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
            F.sqrt(F.try_divide(F.greatest("squares", F.lit(0.0)), "n_scored")).alias("rmse"),
            F.sqrt(F.try_divide("off", "n_scored")).alias("mean_rmse"),
        )
    )
