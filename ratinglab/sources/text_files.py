"""Numbered lines of text files, plain or inside zip archives.

Plain files are split by byte range, as Spark's text reader does, so one large
file is read by many tasks. A first pass counts the lines of each range; a line's
number is its place in its range plus the lines of the file's earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.sources.archives import read_archive_members
from ratinglab.workspace import ensure_checkpoint_dir

TEXT_FILES = "*.{txt,dat,csv,gz,bz2}"
ARCHIVES = "*.zip"

#: Counts of more ranges than this (about 100 MB) are joined by a shuffle instead of a broadcast.
BROADCAST_RANGES = 500_000


def read_text_files(spark: SparkSession, path: str, files: str = TEXT_FILES) -> DataFrame:
    """source_file, line_no (from 1) and line of all files below ``path`` whose names match.

    Lines end at a line feed. Compressed files (gz, bz2) are read too.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", files).option("recursiveFileLookup", "true")
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("range_start"),
        # Both passes read the same ranges in the same order, so they number lines alike.
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    ranges = lines.groupBy("source_file", "range_start").agg(F.count("*").alias("n"), F.min("at").alias("first")).checkpoint()
    earlier = Window.partitionBy("source_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        "source_file", "range_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("offset")
    )
    if ranges.count() <= BROADCAST_RANGES:
        offsets = F.broadcast(offsets)
    numbered = lines.join(offsets, ["source_file", "range_start"])
    return numbered.select("source_file", (F.col("at") + F.col("offset")).alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str, files: str = TEXT_FILES, archives: str = ARCHIVES) -> DataFrame:
    """As ``read_text_files``, with the members of all zip archives below ``path``, named archive/member."""
    packed = read_archive_members(spark, path, archive_glob=archives)
    return read_text_files(spark, path, files).unionByName(
        packed.select(F.concat_ws("/", "archive", "member").alias("source_file"), "line_no", "line")
    )
