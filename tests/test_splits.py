"""Laws of the seeded stratified splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from data_paths import data_root
from ratinglab.sources import tables

COLUMNS = ["user_id", "movie_id", "rating", "ts"]


@pytest.fixture(scope="module")
def rated(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "sf0.001")
    return tables.ratings(spark, folder).where(F.col("rating").isNotNull())


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v or 0) for v in t))


def test_sampled_users_are_exact_and_ranked(spark, sf_small):
    from ratinglab.plans import reports

    out = reports.sampled_user_means(spark, sf_small).orderBy("row_number").collect()
    assert len(out) == 200 and len({r["user_id"] for r in out}) == 200
    means = [r["mean_rating"] for r in out]
    assert means == sorted(means, reverse=True)
