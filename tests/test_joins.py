"""Joins of movies that have a large part of all ratings."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.functions import joins
from ratinglab.plans import inputs
from ratinglab.sources import releases


def _ratings(spark):
    movie = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 40).cast("long").alias("movie_id")
    rating = ((F.col("id") % 9) / 2 + 0.5).alias("rating")
    return spark.range(2000).select((F.col("id") % 97).alias("user_id"), movie, rating, (F.col("id") * 40_000 % 900_001).alias("ts"))


def test_rows_of_a_frequent_key_are_dealt_to_many_tasks(spark):
    rows = _ratings(spark).unionByName(spark.sql("SELECT 1L user_id, CAST(NULL AS BIGINT) movie_id, 1D rating, 5L ts"))
    names = spark.range(30).select(F.col("id").alias("movie_id"), F.concat(F.lit("m"), "id").alias("name")).hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.join_dealt(rows, names, "movie_id", joins.frequent_keys(rows, "movie_id"))
        assert joined.where("movie_id = 7").select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(map(str, joined.select(*rows.columns, "name").collect())) == sorted(
            map(str, rows.join(names, "movie_id", "left").select(*rows.columns, "name").collect())
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_attributes_of_one_movie_are_joined_in_many_tasks(spark):
    movies = spark.range(9).select(F.col("id").alias("movie_id"), F.lit("A title (1990)").alias("title"), F.lit("Drama").alias("genres"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = inputs.with_attributes(_ratings(spark), movies)
        assert joined.where("movie_id = 7").select(F.spark_partition_id()).distinct().count() > 1
        assert joined.count() == 2000 and joined.where("movie_id = 7 AND year_released = 1990").count() >= 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_release_rows_of_one_movie_are_dealt_to_many_tasks(spark, tmp_path):
    _ratings(spark).select(F.concat_ws("::", "user_id", "movie_id", "rating", "ts")).write.text(f"{tmp_path}/ratings")
    spark.range(9).select(F.concat_ws("::", "id", F.lit("A title"), F.lit("Drama"))).write.text(f"{tmp_path}/movies")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loaded = releases.load_rating_release(spark, f"{tmp_path}/ratings", f"{tmp_path}/movies")
        assert loaded.where("movie_id = 7").select(F.spark_partition_id()).distinct().count() > 1
        assert loaded.count() == 2000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
