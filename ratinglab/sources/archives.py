"""Lines of named members of many zip archives, read in parallel.

Spark lists the archives without reading them. Tasks list the members, which are
then dealt out to all tasks, and each is streamed from its archive in batches of
bounded size. So archives and members may be of any size, and only a member is
read by one task alone, since it can't be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_LINES_SCHEMA = "archive STRING, member STRING, line_no BIGINT, line STRING"
BATCH_BYTES = 8 << 20
TASKS_PER_CORE = 4
#: An archive of this size has no members.
EMPTY_ARCHIVE_BYTES = 22


def _opener():
    """Opens a zip archive at any path that Arrow knows.

    This and the functions below refer only to their arguments and to installed
    modules, so they are shipped by value and executors need no copy of this package.
    """

    def open_archive(path: str):
        import re
        import zipfile

        from pyarrow import fs

        # Spark writes file:/x where Arrow expects file:///x, and s3a for s3.
        uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path))
        files, name = fs.FileSystem.from_uri(uri)
        return zipfile.ZipFile(files.open_input_file(name))

    return open_archive


def _members(member_glob: str):
    open_archive = _opener()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import fnmatch

        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_archive(path) as archive:
                    names = [i.filename for i in archive.infolist() if not i.is_dir() and fnmatch.fnmatch(i.filename, member_glob)]
                yield pa.RecordBatch.from_pydict({"archive": pa.array([path] * len(names), pa.string()), "member": pa.array(names, pa.string())})

    return run


def _lines(encoding: str, batch_bytes: int):
    open_archive = _opener()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import io

        for batch in batches:
            for path, member in zip(batch.column("archive").to_pylist(), batch.column("member").to_pylist()):
                with open_archive(path) as archive, io.BufferedReader(archive.open(member), 1 << 20) as stream:
                    done = 0
                    while raw := stream.readlines(batch_bytes):
                        lines = [line.removesuffix(b"\n").decode(encoding, errors="replace") for line in raw]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "archive": pa.array([path] * len(lines)),
                                "member": pa.array([member] * len(lines)),
                                "line_no": pa.array(range(done + 1, done + 1 + len(lines)), pa.int64()),
                                "line": pa.array(lines),
                            }
                        )
                        done += len(lines)

    return run


def read_archive_members(
    spark: SparkSession,
    path: str,
    member_glob: str = "*",
    archive_glob: str = "*.zip",
    encoding: str = "utf-8",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """One row per line of each matching member: archive path, member name, 1-based line number, text."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).option("recursiveFileLookup", "true")
    filled = listed.load(path).where(F.col("length") > EMPTY_ARCHIVE_BYTES)
    members = filled.select("path").mapInArrow(_members(member_glob), "archive STRING, member STRING")
    # A number of partitions, given by hand, isn't reduced for the few bytes that names take.
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    dealt = members.repartition(tasks, F.xxhash64("archive", "member"))
    return dealt.mapInArrow(_lines(encoding, batch_bytes), ARCHIVE_LINES_SCHEMA)
