"""ALS factorization, dense ids, triplets and archives."""

from __future__ import annotations

import math
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from ratinglab.sources.archives import read_archive_members
from ratinglab.sources.releases import parse_release_movies, parse_release_ratings
from ratinglab.sources.text_files import read_text_files
from ratinglab.sources.triplets import read_triplets, write_triplets


def test_triplets_round_trip(spark):
    path = tempfile.mkdtemp(prefix="ratinglab-triplets-") + "/out"
    rows = [(1, 2, 0.5, "train"), (3, 2**40, 4.5, "test"), (5, 6, 1e-7, "test"), (5, 6, 0.1 + 0.2, "validation")]
    df = spark.createDataFrame(rows, "movie_id BIGINT, user_id BIGINT, rating DOUBLE, fold STRING")
    write_triplets(df, path, partition_by="fold")
    text = spark.read.text(f"{path}/fold=test").collect()
    assert sorted(r[0] for r in text)[0] == f"3 {2**40} 4.5"
    back = read_triplets(spark, path).select("movie_id", "user_id", "rating", "fold")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_archive_members_are_read_as_lines(spark):
    base = tempfile.mkdtemp(prefix="ratinglab-zip-")
    # Made-up archive contents.
    with zipfile.ZipFile(os.path.join(base, "one.zip"), "w") as z:
        z.writestr("ratings.dat", "1::2::3::4\n5::6::7::8\r\n")
        z.writestr("movies.dat", "1::a::b\n")
    with zipfile.ZipFile(os.path.join(base, "two.zip"), "w") as z:
        z.writestr("ratings.dat", "9::9::9::9")
    got = read_archive_members(spark, base, member_glob="ratings*").orderBy("archive", "line_no").collect()
    assert [(os.path.basename(r["archive"]), r["line_no"], r["line"]) for r in got] == [
        ("one.zip", 1, "1::2::3::4"),
        ("one.zip", 2, "5::6::7::8\r"),
        ("two.zip", 1, "9::9::9::9"),
    ]


def test_lines_are_numbered_across_the_splits_of_a_file(spark):
    base = tempfile.mkdtemp(prefix="ratinglab-text-")
    files = {"a.txt": [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)], "b.dat": ["one", "", "three\r"], "c.md": ["not read"]}
    for name, lines in files.items():
        with open(os.path.join(base, name), "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_text_files(spark, base)
        assert read.select(F.spark_partition_id()).distinct().count() > 5
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in rows)
    assert got == [(name, i, line) for name in ("a.txt", "b.dat") for i, line in enumerate(files[name], 1)]


def test_members_longer_than_a_batch_keep_their_numbers(spark):
    base = tempfile.mkdtemp(prefix="ratinglab-zip-")
    lines = [f"{i}::{i}" for i in range(1, 5001)]
    with zipfile.ZipFile(os.path.join(base, "one.zip"), "w") as z:
        z.writestr("deep/long.dat", "\n".join(lines))
        z.writestr("empty.dat", "")
    zipfile.ZipFile(os.path.join(base, "nothing.zip"), "w").close()
    got = read_archive_members(spark, base, batch_bytes=1000).orderBy("line_no").collect()
    assert [(r.member, r.line_no, r.line) for r in got] == [("deep/long.dat", i, line) for i, line in enumerate(lines, 1)]


def test_release_lines_keep_their_text(spark):
    # Made-up catalogue and rating lines.
    movies = ["7::Old::x", "7::A::B::C|D", "8:: T ::", "no id::x::y", "9"]
    ratings = ["1::7::3.5::10", "1::8::::", "2::6::x::5", ""]
    table = lambda lines: spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 1)], "source_file STRING, line_no BIGINT, line STRING")
    assert sorted(parse_release_movies(table(movies)).collect()) == [(7, "A", "B::C|D"), (8, " T ", ""), (9, "", "")]
    assert [tuple(r)[2:] for r in parse_release_ratings(table(ratings)).collect()] == [
        (1, 7, 3.5, 10), (1, 8, None, None), (2, 6, None, 5), (None, None, None, None)
    ]
