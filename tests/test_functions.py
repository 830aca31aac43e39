"""Hand-checked cases for the column functions, parsers and small operators."""

from __future__ import annotations

import datetime as dt

import pytest

from ratinglab.functions import clean_tags, fixed_fold, is_on_scale, release_year, tagset_of, utc_year
from ratinglab.sources import deliveries


def test_release_year_takes_the_bracket_that_ends_the_title(spark):
    titles = [
        ("a (06) (1994)", 1994),
        ("a (2001) (1968)", 1968),
        ("no year", None),
        ("space after (1994) ", None),
        ("two digits (94)", None),
        ("line break (1994)\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in titles], "title STRING")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    assert got == [y for _, y in titles]


def test_utc_year_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(946684799,), (946684800,), (None,)], "ts BIGINT")
    for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(utc_year("ts")).collect()] == [1999, 2000, None]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_tags_are_cleaned_sorted_and_deduplicated(spark):
    rows = [
        ("Sci-Fi|Action",),
        ("Action|Sci-Fi",),
        ("(no genres listed)",),
        ("",),
        (" Drama | Drama |Film-Noir||",),
        ("comedy|Comedy",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "genres STRING").select(clean_tags("genres").alias("t"))
    got = df.select("t", tagset_of("t").alias("s")).collect()
    assert got[0]["s"] == got[1]["s"] == "Action|SciFi"
    assert got[2]["t"] == ["NoGenre"]
    assert got[3]["t"] == [] and got[3]["s"] == ""
    assert got[4]["t"] == ["Drama", "FilmNoir"]
    assert got[5]["t"] == ["Comedy", "comedy"]
    assert got[6]["t"] is None and got[6]["s"] is None


def test_fixed_fold_and_rating_scale(spark):
    df = spark.createDataFrame([(0, 0.5), (4, 5.0), (5, 3.25), (13, 5.5), (14, 0.0), (99, 4.5)], "ts BIGINT, r DOUBLE")
    got = df.select(fixed_fold("ts"), is_on_scale("r")).collect()
    assert [g[0] for g in got] == ["validation", "validation", "test", "test", "train", "train"]
    assert [g[1] for g in got] == [True, True, False, False, False, True]


# Made-up delivery lines for the parser tests.
RATING_LINES = [
    ("f1", 1, "1::10::4::100"),
    ("f1", 2, "1::10::4.5::100\r"),
    ("f1", 3, ""),
    ("f1", 4, "userId::movieId::rating::timestamp"),
    ("f1", 5, "1::10::4"),
    ("f1", 6, "1::10::4::100::7"),
    ("f1", 7, "1::10::4,5::100"),
    ("f1", 8, "1::10::5.5::100"),
    ("f1", 9, " 2 :: 11 :: 0.5 :: 200 "),
    ("f1", 10, "NA::10::4::100"),
    ("f1", 11, "99999999999999999999::10::4::100"),
    ("f1", 12, "1::10::04.50::100"),
    ("f1", 13, "   \r"),
]


def test_rating_line_reasons(spark):
    rows = [(f, n, dt.datetime(2008, 1, 1), line) for f, n, line in RATING_LINES]
    lines = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING")
    got = {r["line_no"]: r for r in deliveries.parse_rating_lines(lines).collect()}
    reasons = {n: got[n]["reason"] for n in got}
    assert reasons == {
        1: None, 2: None, 3: "empty", 4: "bad_number", 5: "field_count", 6: "field_count",
        7: "bad_number", 8: "off_scale", 9: None, 10: "bad_number", 11: "bad_number", 12: None, 13: "empty",
    }
    assert (got[9]["user_id"], got[9]["movie_id"], got[9]["rating"], got[9]["ts"]) == (2, 11, 0.5, 200)
    assert got[12]["rating"] == 4.5


def test_a_line_is_parsed_once_also_below_a_filter(spark):
    lines = spark.createDataFrame([("f", 1, "1::10::4::100")], "source_file STRING, line_no BIGINT, line STRING")
    parsed = deliveries.parse_rating_lines(lines)
    for rows in (parsed, parsed.where("reason IS NULL").select("movie_id", "rating")):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_movie_lines_split_into_exactly_three_fields(spark):
    rows = [("m", 1, dt.datetime(2008, 1, 1), "1::a::b::c"), ("m", 2, dt.datetime(2008, 1, 1), "1::a"),
            ("m", 3, dt.datetime(2008, 1, 1), "x12::a::b"), ("m", 4, dt.datetime(2008, 1, 1), " 7 ::t (1999) ::G\r"),
            ("m", 5, dt.datetime(2008, 1, 1), "1e3::a::b"), ("m", 6, dt.datetime(2008, 1, 1), "")]
    lines = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING")
    got = {r["line_no"]: r for r in deliveries.parse_movie_lines(lines).collect()}
    assert (got[1]["movie_id"], got[1]["title"], got[1]["genres"]) == (1, "a", "b::c")
    assert (got[2]["title"], got[2]["genres"]) == ("a", "")
    assert (got[4]["movie_id"], got[4]["title"], got[4]["genres"]) == (7, "t (1999) ", "G")
    assert [n for n in sorted(got) if got[n]["keep"]] == [1, 2, 4]


def test_first_arrival_counts_a_redelivered_line_once(spark):
    rows = [
        ("f", 1, dt.datetime(2008, 1, 1), "1::2::3::4"),
        ("f", 1, dt.datetime(2008, 2, 1), "1::2::3::4"),
        ("f", 2, dt.datetime(2008, 1, 1), "1::2::3::4"),
    ]
    lines = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING")
    got = deliveries.first_arrival(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["received_at"]) for r in got] == [(1, dt.datetime(2008, 1, 1)), (2, dt.datetime(2008, 1, 1))]
