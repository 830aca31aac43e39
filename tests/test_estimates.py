"""Estimates stay within their bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.plans import profile
from ratinglab.sources import tables


def test_distinct_raters_are_close(spark, sf_mid):
    exact = tables.ratings(spark, sf_mid).groupBy("movie_id").agg(F.count_distinct("user_id").alias("n"), F.count("*").alias("rows"))
    rows = profile.approx_distinct_raters_per_movie(spark, sf_mid).join(exact, "movie_id").collect()
    assert len(rows) == exact.count() and max(r.n for r in rows) > 5000
    for r in rows:
        assert abs(r.n_users_est - r.n) <= max(0.05 * r.n, 2 if r.n < 40 else 0) and r.n_ratings == r.rows
