"""Stored results: versions that later runs leave alone, and one board of scores.

A run writes its result to a new folder and then adds one small row that names the
folder. The latest such row tells the current version, so results change in one
step and whoever reads an earlier version can go on. Scores are added to one table
in the same way; of a model's scores on a fold, the latest counts.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.plans.inputs import output_dir
from ratinglab.workspace import run_folder

SCORES_SCHEMA = "method STRING, fold STRING, penalty DOUBLE, rmse DOUBLE, n_scored BIGINT, n_total BIGINT"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def new_version(spark: SparkSession, source_dir: str, name: str) -> str:
    """An unused folder for a version of the result ``name``."""
    return run_folder(output_dir(spark, source_dir, name))


def make_current(spark: SparkSession, source_dir: str, name: str, folder: str) -> None:
    """Make a written folder the current version of the result ``name``."""
    row = spark.createDataFrame([(time.time_ns(), folder)], "written_at BIGINT, folder STRING")
    row.coalesce(1).write.mode("append").parquet(output_dir(spark, source_dir, f"{name}/current"))


def current_version(spark: SparkSession, source_dir: str, name: str) -> str | None:
    """The folder of the current version of the result ``name``, if there is one."""
    versions = read_if_exists(spark, output_dir(spark, source_dir, f"{name}/current"))
    return None if versions is None else versions.orderBy(F.desc("written_at"), "folder").first().folder


def publish(spark: SparkSession, source_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Store a table as the current version of the result ``name`` and return what was stored."""
    folder = new_version(spark, source_dir, name)
    table.write.parquet(folder)
    make_current(spark, source_dir, name, folder)
    return spark.read.parquet(folder)


def record_scores(spark: SparkSession, source_dir: str, scores: Iterable[tuple]) -> None:
    """Add scores (method, fold, penalty, rmse, n_scored, n_total) to the board."""
    rows = spark.createDataFrame(list(scores), SCORES_SCHEMA).withColumn("recorded_at", F.lit(time.time_ns()))
    rows.coalesce(1).write.mode("append").parquet(output_dir(spark, source_dir, "scores"))


def score_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest score of every model and fold, best first within a fold."""
    scores = spark.read.parquet(output_dir(spark, source_dir, "scores"))
    columns = [c for c in scores.columns if c not in ("method", "fold")]
    latest = F.max(F.struct("recorded_at", *(c for c in columns if c != "recorded_at"))).alias("row")
    return scores.groupBy("method", "fold").agg(latest).select("method", "fold", "row.*").drop("recorded_at").orderBy("fold", "rmse")
