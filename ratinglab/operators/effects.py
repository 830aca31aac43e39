"""Additive-effect rating models.

A prediction is the training mean ``mu`` plus one bias per effect key
(movie, user, movie age, release year, genre set). A bias is
``sum(residual) / (n + penalty)`` over the key's training rows, where the
residual is ``rating - mu`` (independent fits) or the rating minus ``mu`` and
all earlier biases (sequential fits). An unseen key has no bias, so the
prediction is null and RMSE skips the row.

All fits are grouped aggregations (combined map-side, so a hot movie costs one
partial row per task) followed by left joins of the bias tables; the one-row
mean enters as a scalar subquery, computed once and used as a constant.
Scores that need no single predictions come from ``effect_scores``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.joins import by_key, join_dealt, largest_keys
from ratinglab.workspace import ensure_checkpoint_dir

# Keys that can be null (title without a year, movie missing from the
# catalogue); they are matched with null equal to null.
NULLABLE_KEYS = frozenset({"year_diff", "year_released", "tagset"})


def training_mean(train: DataFrame) -> DataFrame:
    """One row: ``mu``, the mean training rating."""
    return train.agg(F.avg("rating").alias("mu"))


def with_mean(df: DataFrame, mu: DataFrame) -> DataFrame:
    """Add column ``mu`` from the one-row mean table, as a scalar subquery."""
    return df.withColumn("mu", mu.select("mu").scalar())


def attach(df: DataFrame, table: DataFrame, key: str, value: str, value_as: str) -> DataFrame:
    """Left-join one column of a per-key table with ``n_train`` onto ``df``.

    Nullable keys are matched with ``<=>``, which Spark still executes as an
    equi-join (hash of the coalesced key plus a null flag).
    """
    right = table.select(F.col(key).alias("_key"), F.col(value).alias(value_as))
    if key in NULLABLE_KEYS:
        return df.join(right, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    if key != "movie_id":
        return df.join(right.withColumnRenamed("_key", key), key, "left")
    return join_dealt(df, right.withColumnRenamed("_key", key), key, largest_keys(table, key, "n_train"))


def _fit_table(rows: DataFrame, key: str, residual, penalty: float) -> DataFrame:
    sums = rows.groupBy(key).agg(F.sum(residual).alias("_s"), F.count("*").alias("n_train"))
    return sums.select(
        key, (F.col("_s") / (F.col("n_train") + F.lit(float(penalty)))).alias("bias"), "n_train"
    )


@dataclass
class AdditiveEffectsModel:
    """Fitted model: the one-row mean and one bias table per key."""

    keys: list[str]
    mu: DataFrame
    tables: list[DataFrame]
    penalty: float = 0.0
    mode: str = "sequential"

    def table(self, key: str) -> DataFrame:
        return self.tables[self.keys.index(key)]

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add the prediction: mu plus every bias, null when any is missing."""
        out = with_mean(df, self.mu)
        bias_cols = []
        for i, (key, table) in enumerate(zip(self.keys, self.tables)):
            name = f"_b{i}"
            out = attach(out, table, key, "bias", name)
            bias_cols.append(F.col(name))
        pred = F.col("mu")
        for b in bias_cols:
            pred = pred + b
        return out.withColumn(prediction_col, pred).drop("mu", *[f"_b{i}" for i in range(len(self.keys))])

    def save(self, path: str) -> None:
        """Write mu and the bias tables as Parquet under ``path``."""
        self.mu.write.mode("overwrite").parquet(f"{path}/mu")
        for key, table in zip(self.keys, self.tables):
            table.write.mode("overwrite").parquet(f"{path}/{key}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys: Sequence[str], penalty: float = 0.0) -> AdditiveEffectsModel:
        mu = spark.read.parquet(f"{path}/mu")
        tables = [spark.read.parquet(f"{path}/{k}") for k in keys]
        return cls(list(keys), mu, tables, penalty)


@dataclass
class AdditiveEffects:
    """Estimator for additive effects.

    ``mode="independent"`` fits every key to ``rating - mu``; ``"sequential"``
    fits each key to the residual left by the keys before it, with one shared
    penalty. With one key the two modes agree.
    """

    keys: list[str]
    penalty: float = 0.0
    mode: str = "sequential"
    mu: DataFrame | None = field(default=None, repr=False)

    def fit(self, train: DataFrame) -> AdditiveEffectsModel:
        if self.mode not in ("independent", "sequential"):
            raise ValueError(f"unknown mode {self.mode!r}")
        ensure_checkpoint_dir(train.sparkSession)
        mu = (self.mu if self.mu is not None else training_mean(train)).checkpoint()
        rows = with_mean(train, mu)
        tables = []
        residual = F.col("rating") - F.col("mu")
        for i, key in enumerate(self.keys):
            # Later effects and predictions read this table again, so it is fitted once.
            table = _fit_table(rows, key, residual, self.penalty).checkpoint()
            tables.append(table)
            if self.mode == "sequential" and i + 1 < len(self.keys):
                name = f"_b{i}"
                rows = attach(rows, table, key, "bias", name)
                if self.keys[i + 1] not in NULLABLE_KEYS:
                    rows = by_key(rows, self.keys[i + 1], table.agg(F.sum("n_train")).first()[0] or 0)
                residual = residual - F.col(name)
        return AdditiveEffectsModel(list(self.keys), mu, tables, self.penalty, self.mode)


def score(predicted: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse over rows with a prediction, n_scored and n_total.

    NaN predictions are treated as missing, so one NaN cannot poison the mean.
    """
    p = F.when(~F.isnan(F.col(prediction)), F.col(prediction))
    err = F.col(label) - p
    return predicted.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(p).alias("n_scored"),
        F.count(F.lit(1)).alias("n_total"),
    )
