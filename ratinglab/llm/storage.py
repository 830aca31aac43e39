"""Folders for tables that operators write: new ones, where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratinglab.workspace import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared checkpoint folder that nothing has used before."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` and read it back, so that later steps survive lost executors."""
    path = new_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
