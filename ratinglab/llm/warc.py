"""Web archives: write pages as WARC records and read archives as a Spark source.

Pages become ``response`` records with an HTTP head and the page as payload. Of
pages with equal payloads only that with the largest id keeps it; the others
become ``revisit`` records that refer to it.

``spark.read.format("warc")`` plans partitions of whole files of about equal
size, takes filters on header fields, reads a record's head first and steps over
the payload of every record that the filters reject, or of all records with the
option ``payload=false``. Archives may be plain or compressed with gzip.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

RECORD_END = "\r\n\r\n"
PARTITION_BYTES = 64 << 20
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Columns of the source and the header fields that they hold.
HEADER_FIELDS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as archives name payloads."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS)


def page_records(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record (``record``) per row of ``pages`` (page_id, url, html).

    A null page is an empty payload. Payloads under ``least_bytes`` are always
    written in full. Rows that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    described = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20]+", "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        sha1_base32(payload.cast("binary")).alias("digest"),
    )
    holders = described.groupBy("digest").agg(F.max("page_id").alias("holder"))
    revisit = (F.col("bytes") >= least_bytes) & (F.col("page_id") < F.col("holder"))
    is_revisit = F.coalesce(revisit, F.lit(False))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    page_urn = lambda column: F.concat(F.lit("<urn:x-page:"), F.col(column).cast("string"), F.lit(">"))
    http_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit("\r\n"),
    )
    block_bytes = F.octet_length("http_head") + F.when(F.col("is_revisit"), 0).otherwise(F.col("bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("is_revisit"), "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", page_urn("page_id")), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(
            F.col("is_revisit"),
            F.concat(
                line("WARC-Refers-To", page_urn("holder")),
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"),
    )
    return (
        described.join(holders, "digest")
        .withColumns({"is_revisit": is_revisit, "http_head": http_head})
        .select(F.concat(head, "http_head", F.when(F.col("is_revisit"), "").otherwise(F.col("payload"))).alias("record"))
    )


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write ``pages`` as archives; Spark's text writer ends each record as the format asks."""
    page_records(pages, least_bytes).write.option("lineSep", RECORD_END).text(path, compression=compression)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


class WarcSource(DataSource):
    """Records of WARC files: header fields, the HTTP length and the payload."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADER_FIELDS) + ", http_length bigint, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false")


class Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self._path = re.sub(r"^file:/+", "/", path)
        self._payload = payload
        self._wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take equality tests on header fields; Spark evaluates the rest."""
        for test in filters:
            field = HEADER_FIELDS.get(test.attribute[0]) if isinstance(test, EqualTo | In) else None
            if field is None:
                yield test
                continue
            values = {test.value} if isinstance(test, EqualTo) else set(test.value)
            self._wanted[field] = self._wanted.get(field, values) & values

    def partitions(self) -> list[Files]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(self._path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        parts: list[Files] = []
        room = 0
        for file in sorted((x for x in found if x.is_file and x.base_name[0] not in "._"), key=lambda x: x.path):
            if room < file.size or not parts:
                parts.append(Files([]))
                room = PARTITION_BYTES
            parts[-1].paths.append(file.path)
            room -= file.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self._path)
        for path in partition.paths:
            with store.open_input_file(path) as source:
                plain = gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source
                yield from self._records(io.BufferedReader(plain, 1 << 20))

    def _records(self, file: io.BufferedReader) -> Iterator[tuple]:
        while version := file.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {version[:60]!r}")
            fields = _fields(file)
            end = file.tell() + int(fields["content-length"])
            if all(fields.get(field) in values for field, values in self._wanted.items()):
                length = None
                if fields.get("content-type", "").startswith("application/http"):
                    file.readline()
                    length = _fields(file).get("content-length")
                payload = file.read(end - file.tell()) if self._payload else None
                head = [fields.get(field) for field in HEADER_FIELDS.values()]
                yield (*head, length and int(length), payload)
            file.seek(end)


def _fields(file: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    fields = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields
