"""Where jobs write their tables.

Jobs write results (folds, models, leaderboards, ingested tables) under a
shared folder the cluster names. The root is, in order of preference, the
session setting ``ratinglab.warehouse`` or a ``ratinglab`` folder inside
``spark.checkpoint.dir``; both must be visible to every executor. Each input
folder gets its own subfolder so runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ratinglab.warehouse"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/Dataset checkpoints go to the shared folder; return it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables derived from the tables in ``source_dir``."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = shared_root(spark) + "/ratinglab"
    source = source_dir.rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    name = source.rsplit("/", 1)[-1] or "root"
    return f"{root.rstrip('/')}/{name}-{tag}"


def run_folder(path: str) -> str:
    """A new folder under ``path``, so that a later run leaves this run's result readable."""
    return f"{path.rstrip('/')}/run-{uuid.uuid4().hex}"
