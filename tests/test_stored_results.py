"""Results stay readable and follow their input when jobs run again."""

from __future__ import annotations

import os

import pytest

from ratinglab.plans import ingest, models, records


def test_ingest_returns_the_given_lines_only(spark, sf_small, scratch_dir):
    folder = os.path.join(scratch_dir, "deliveries")
    lines = spark.read.parquet(os.path.join(sf_small, "rating_lines.parquet"))
    lines.write.parquet(f"{folder}/rating_lines.parquet")
    everything = ingest.ingest_rating_lines(spark, folder).count()
    lines.where("line_no <= 3").write.mode("overwrite").parquet(f"{folder}/rating_lines.parquet")
    spark.catalog.refreshByPath(f"{folder}/rating_lines.parquet")
    fewer = ingest.ingest_rating_lines(spark, folder)
    assert 0 < fewer.count() < everything
    assert fewer.where("line_no > 3").count() == 0


@pytest.mark.parametrize("job", [models.fit_fixed_penalty_effects, models.tune_movie_user_penalty, models.effects_leaderboard])
def test_a_result_outlives_the_next_run(spark, sf_small, job):
    first = job(spark, sf_small)
    job(spark, sf_small)
    assert first.count() > 0


def test_the_board_shows_each_models_latest_score(spark, sf_small, scratch_dir):
    before = spark.conf.get("ratinglab.warehouse")
    spark.conf.set("ratinglab.warehouse", f"{scratch_dir}/board")
    try:
        records.record_scores(spark, sf_small, [("movie", "test", None, 9.0, 1, 1), ("mean", "test", None, 8.0, 1, 1)])
        models.model_movie_effect(spark, sf_small)
        models.tune_user_penalty(spark, sf_small)
        board = {r.method: r for r in records.score_board(spark, sf_small).collect()}
    finally:
        spark.conf.set("ratinglab.warehouse", before)
    expected = {r.method: r for r in models.leaderboard(spark, sf_small).collect()}
    assert sorted(board) == ["mean", "movie", "reg_user"] and board["mean"].rmse == 8.0
    for method in ("movie", "reg_user"):
        assert board[method].rmse == pytest.approx(expected[method].rmse)
        assert board[method].penalty == expected[method].penalty
