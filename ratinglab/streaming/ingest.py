"""Continuous ingestion of rating deliveries with Structured Streaming.

Delivered lines land as Parquet files (``source_file, line_no, received_at,
line``) in a landing folder, in arrival order. Two queries read them:

* ``start_rating_ingest`` parses every line once and appends valid rows to a
  rating table and invalid ones to a quarantine table;
* ``start_movie_totals`` keeps a running count and mean rating per movie.

Both drop a line already seen under the same ``(source_file, line_no)``, so
a file delivered again, before or after a restart, adds nothing. There is no
watermark: late lines (old ``ts``, or a redelivery long after the first) are
never dropped, and the de-duplication state holds one key per delivered
line. On a cluster that state belongs in the RocksDB state store provider.

Progress and state live in the checkpoint folder; each micro-batch writes
under its own ``batch_id`` folder in overwrite mode, so a batch replayed after
a failure replaces its own output instead of adding it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratinglab.sources import deliveries
from ratinglab.sources.deliveries import LINE_KEY
from ratinglab.sources.tables import LINES_SCHEMA


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream, files taken in arrival order."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _unique_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(list(LINE_KEY))


def start_rating_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start parsing delivered lines into the rating and quarantine tables."""
    parsed = deliveries.parse_rating_lines(
        _unique_lines(delivery_stream(spark, landing_dir, max_files_per_trigger))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            deliveries.valid_ratings(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
            deliveries.invalid_ratings(batch).write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def start_movie_totals(
    spark: SparkSession,
    landing_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping running totals per movie of valid delivered ratings.

    The state holds a count and a rating sum per movie; every micro-batch
    rewrites the totals table from it, so a restart continues the totals.
    """
    valid = deliveries.parse_rating_lines(
        _unique_lines(delivery_stream(spark, landing_dir, max_files_per_trigger))
    ).where(F.col("reason").isNull())
    totals = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "movie_id", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating")
        ).write.mode("overwrite").parquet(totals_dir)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rating table written by ``start_rating_ingest``."""
    return spark.read.parquet(table_dir).select(*LINE_KEY, "user_id", "movie_id", "rating", "ts")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select(*LINE_KEY, "line", "reason")


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    return spark.read.parquet(totals_dir)
