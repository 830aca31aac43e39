"""A table of rows from files that may be delivered again, each file counting as last delivered.

Every load writes the deliveries it adds to a folder of its own, and then one
small row per delivery to a table of versions. Rows count only if the versions
name their load, so a file's rows are replaced in one step: a load that fails
half-way shows nothing, and one that finds nothing new writes nothing. A delivery
is told by file, time and a digest of its lines, and readers of earlier rows are
never disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.workspace import ensure_checkpoint_dir

DELIVERY = ["source_file", "received_at", "digest"]


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """source_file, received_at and digest of each file's last delivery in ``lines``."""
    digest = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("digest")
    deliveries = lines.groupBy("source_file", "received_at").agg(digest)
    last = deliveries.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return deliveries.join(last, ["source_file", "received_at"]).select(DELIVERY)


def _versions(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/versions")
    except AnalysisException:
        return None


def load_deliveries(lines: DataFrame, table: str, parse: Callable[[DataFrame], DataFrame]) -> None:
    """Add each file's last delivery of ``lines`` (source_file, line_no, received_at, line) to ``table``, parsed.

    Deliveries that the table has already are left out.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    versions = _versions(lines.sparkSession, table)
    new = latest_deliveries(lines)
    if versions is not None:
        new = new.join(versions, DELIVERY, "left_anti")
    load = f"run-{uuid.uuid4().hex}"
    new = new.withColumn("load", F.lit(load)).checkpoint()
    if versions is not None and new.isEmpty():
        return
    parse(lines.join(new, ["source_file", "received_at"])).write.parquet(f"{table}/rows/load={load}")
    new.write.mode("append").parquet(f"{table}/versions")


def stored_rows(spark: SparkSession, table: str, deliveries: DataFrame | None = None) -> DataFrame:
    """The rows of ``deliveries``, or of each file's last delivery in the whole table."""
    versions = _versions(spark, table)
    if deliveries is None:
        last = versions.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
        deliveries = versions.join(last, ["source_file", "received_at"])
    # Loads that ran at once may both have added a delivery.
    chosen = versions.join(deliveries.select(DELIVERY), DELIVERY, "left_semi").groupBy(DELIVERY).agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{table}/rows").join(chosen.drop("digest"), ["source_file", "received_at", "load"], "left_semi")
