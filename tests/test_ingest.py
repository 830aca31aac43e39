"""Idempotent appends, upsert precedence and the streaming ingest with a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from ratinglab.operators import file_versions
from ratinglab.operators.merge import merge_catalogue, merge_ratings
from ratinglab.plans import ingest
from ratinglab.plans.ingest import ingest_rating_deliveries
from ratinglab.sources import deliveries
from ratinglab.streaming import ingest as stream

LINES_SCHEMA = "source_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING"
DAY1 = dt.datetime(2008, 1, 1, 10)
DAY2 = dt.datetime(2008, 3, 1, 10)

# Made-up deliveries: two files, one of them delivered twice.
FIRST = [
    ("a.dat", 1, DAY1, "1::10::4::100"),
    ("a.dat", 2, DAY1, "1::10::4::100"),
    ("a.dat", 3, DAY1, "bad line"),
    ("b.dat", 1, DAY1, "2::10::3.5::200\r"),
]
SECOND = [
    ("a.dat", 1, DAY2, "1::10::4::100"),
    ("a.dat", 2, DAY2, "1::10::4::100"),
    ("a.dat", 3, DAY2, "bad line"),
    ("c.dat", 1, DAY2, "3::11::5::50"),
]


def test_append_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="ratinglab-ingest-")
    table, quarantine = f"{base}/t", f"{base}/q"
    ingest_rating_deliveries(spark, spark.createDataFrame(FIRST, LINES_SCHEMA), table, quarantine)
    ingest_rating_deliveries(spark, spark.createDataFrame(FIRST + SECOND, LINES_SCHEMA), table, quarantine)
    ingest_rating_deliveries(spark, spark.createDataFrame(SECOND, LINES_SCHEMA), table, quarantine)
    got = sorted((r["source_file"], r["line_no"]) for r in spark.read.parquet(table).collect())
    assert got == [("a.dat", 1), ("a.dat", 2), ("b.dat", 1), ("c.dat", 1)]
    assert spark.read.parquet(quarantine).count() == 1


def test_rating_upsert_precedence(spark):
    log = spark.createDataFrame(
        [(1, 10, 3.0, 100), (1, 10, 4.0, 100), (2, 10, 2.0, 300), (3, 10, 1.0, 50)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    )
    delivered = spark.createDataFrame(
        [
            (1, 10, 1.0, 90, DAY1, "a", 1),
            (2, 10, 5.0, 300, DAY1, "a", 2),
            (2, 10, 4.5, 300, DAY2, "a", 3),
            (4, 10, 2.5, 10, DAY1, "b", 1),
        ],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, received_at TIMESTAMP, source_file STRING, line_no BIGINT",
    )
    merged = merge_ratings(log, delivered)
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"]) for r in merged.collect()}
    assert got == {(1, 10): (4.0, 100), (2, 10): (4.5, 300), (3, 10): (1.0, 50), (4, 10): (2.5, 10)}
    again = merge_ratings(merged, delivered)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_catalogue_upsert_is_idempotent(spark):
    movies = spark.createDataFrame([(1, "Old (1990)", "Drama"), (2, "Kept (1991)", "War")], "movie_id BIGINT, title STRING, genres STRING")
    delivered = spark.createDataFrame(
        [(1, "New (1990)", "Drama|War", DAY1, "m1.dat", 1), (1, "Newer (1990)", "", DAY2, "m2.dat", 4),
         (3, "Fresh (2008)", "Comedy", DAY1, "m1.dat", 2)],
        "movie_id BIGINT, title STRING, genres STRING, received_at TIMESTAMP, source_file STRING, line_no BIGINT",
    )
    merged = merge_catalogue(movies, delivered)
    got = {r["movie_id"]: (r["title"], r["genres"], r["updated_from"]) for r in merged.collect()}
    assert got == {1: ("Newer (1990)", "", "m2.dat"), 2: ("Kept (1991)", "War", None), 3: ("Fresh (2008)", "Comedy", "m1.dat")}
    assert sorted(tuple(r) for r in merge_catalogue(merged, delivered).collect()) == sorted(tuple(r) for r in merged.collect())


def test_stream_survives_restart_and_redelivery(spark):
    base = tempfile.mkdtemp(prefix="ratinglab-stream-")
    landing = os.path.join(base, "landing")
    spark.createDataFrame(FIRST, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    args = (landing, f"{base}/t", f"{base}/q", f"{base}/cp")
    stream.start_rating_ingest(spark, *args).awaitTermination()
    spark.createDataFrame(SECOND, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream.start_rating_ingest(spark, *args).awaitTermination()
    got = stream.read_ingested(spark, f"{base}/t").toPandas()
    batch = deliveries.valid_ratings(
        deliveries.parse_rating_lines(deliveries.first_arrival(spark.createDataFrame(FIRST + SECOND, LINES_SCHEMA)))
    ).toPandas()
    assert_same(got, batch)
    assert stream.read_quarantine(spark, f"{base}/q").count() == 1


def test_stream_totals_continue_after_restart(spark):
    base = tempfile.mkdtemp(prefix="ratinglab-totals-")
    landing = os.path.join(base, "landing")
    spark.createDataFrame(FIRST, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream.start_movie_totals(spark, landing, f"{base}/totals", f"{base}/cp").awaitTermination()
    spark.createDataFrame(SECOND, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream.start_movie_totals(spark, landing, f"{base}/totals", f"{base}/cp").awaitTermination()
    got = {r["movie_id"]: (r["n_ratings"], r["mean_rating"]) for r in stream.read_totals(spark, f"{base}/totals").collect()}
    assert got == {10: (3, (4 + 4 + 3.5) / 3), 11: (1, 5.0)}


def test_parse_keeps_repeated_lines_at_other_numbers(spark):
    parsed = deliveries.parse_rating_lines(spark.createDataFrame(FIRST, LINES_SCHEMA))
    assert parsed.where(F.col("reason").isNull()).count() == 3


def _delivery(spark, name, day, lines):
    rows = [(name, i, f"2008-01-{day:02d} 00:00:00", line) for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, received_at STRING, line STRING")
    return table.withColumn("received_at", F.col("received_at").cast("timestamp"))


def test_files_count_as_last_delivered(spark, scratch_dir):
    # Made-up deliveries: the second of file a is corrected and shorter, the third broken in one line.
    first, second = ["1::1::3::5", "1::2::3::5", "1::3::3::5"], ["1::1::4::5", "1::3::3::5"]
    a1, a2, a3 = (_delivery(spark, "a", day, lines) for day, lines in ((1, first), (2, second), (3, ["1::1::4::5", "1::3::x::5"])))
    b = _delivery(spark, "b", 1, ["2::1::3::5"])
    table = f"{scratch_dir}/redelivered"
    rows = lambda df: sorted((r.source_file, r.line_no, r.received_at.day, r.movie_id, r.rating, r.reason) for r in df.collect())
    held = ingest.load_redelivered(spark, a2.unionAll(b).unionAll(a1), table)
    expected = [("a", 1, 2, 1, 4.0, None), ("a", 2, 2, 3, 3.0, None), ("b", 1, 1, 1, 3.0, None)]
    assert rows(held) == expected
    loads = spark.read.parquet(f"{table}/rows").select("load").distinct()
    before = loads.count()
    assert rows(ingest.load_redelivered(spark, b.unionAll(a1).unionAll(a2), table)) == expected
    assert loads.count() == before
    ingest.load_redelivered(spark, a3, table)
    assert rows(file_versions.stored_rows(spark, table)) == [
        ("a", 1, 3, 1, 4.0, None), ("a", 2, 3, None, None, "bad_number"), ("b", 1, 1, 1, 3.0, None)
    ]
    assert rows(held) == expected
