"""Effect models on a hand-checked example and sweep-versus-refit properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import backtest
from ratinglab.operators.backtest import yearly_backtest
from ratinglab.operators.effects import AdditiveEffects, score
from ratinglab.plans import inputs, models

# Train mean is 3; movie 9 has no train row.
TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (3, 2, 1.0)]
TEST = [(1, 3, 3.0), (3, 1, 4.0), (2, 9, 5.0)]
SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def _predictions(model, test):
    rows = model.transform(test).orderBy("user_id", "movie_id").collect()
    return {(r["user_id"], r["movie_id"]): r["prediction"] for r in rows}


def _rmse(model, test):
    return score(model.transform(test)).first()


def test_movie_effect(small):
    train, test = small
    m = AdditiveEffects(["movie_id"]).fit(train)
    p = _predictions(m, test)
    assert p[(1, 3)] == pytest.approx(2.0) and p[(3, 1)] == pytest.approx(4.5) and p[(2, 9)] is None
    s = _rmse(m, test)
    assert s["rmse"] == pytest.approx(0.790569, abs=1e-6) and s["n_scored"] == 2 and s["n_total"] == 3


def test_user_effect(small):
    train, test = small
    s = _rmse(AdditiveEffects(["user_id"]).fit(train), test)
    assert s["rmse"] == pytest.approx(2.160247, abs=1e-6) and s["n_scored"] == 3


def test_independent_is_not_sequential(small):
    train, test = small
    independent = AdditiveEffects(["movie_id", "user_id"], mode="independent").fit(train)
    p = _predictions(independent, test)
    assert p[(1, 3)] == pytest.approx(3.0) and p[(3, 1)] == pytest.approx(2.5)
    assert _rmse(independent, test)["rmse"] == pytest.approx(1.060660, abs=1e-6)
    sequential = AdditiveEffects(["movie_id", "user_id"], penalty=0.0).fit(train)
    p = _predictions(sequential, test)
    assert p[(1, 3)] == pytest.approx(2.75) and p[(3, 1)] == pytest.approx(3.5)
    assert _rmse(sequential, test)["rmse"] == pytest.approx(0.395285, abs=1e-6)


def test_mean_model(small):
    train, test = small
    mu = train.agg(F.avg("rating").alias("mu"))
    s = score(test.withColumn("prediction", mu.select("mu").scalar())).first()
    assert s["rmse"] == pytest.approx(1.290994, abs=1e-6)


def test_single_bias_shrinks_as_penalty_grows(spark, sf_small):
    train, _, _ = inputs.folds(spark, sf_small)
    low = AdditiveEffects(["movie_id"], penalty=0.0).fit(train).table("movie_id")
    high = AdditiveEffects(["movie_id"], penalty=5.0).fit(train).table("movie_id")
    joined = low.alias("a").join(high.alias("b"), "movie_id")
    assert joined.where(F.abs(F.col("b.bias")) > F.abs(F.col("a.bias")) + 1e-12).count() == 0


def test_later_ratings_change_no_earlier_year(spark):
    rows = [(u, m, f"g{m % 2}" if m else None, float(1 + (u * m + y) % 5), 2000 + y) for u in range(6) for m in range(4) for y in range(3) if (u + m + y) % 3]
    table = lambda r: spark.createDataFrame(r, "user_id BIGINT, movie_id BIGINT, tagset STRING, rating DOUBLE, year INT")
    yearly = lambda r: {row.year: tuple(row)[1:] for row in yearly_backtest(table(r), 4.5).collect()}
    before, after = yearly(rows), yearly([*rows, *((u, 9, "g1", 1.0, 2003) for u in range(9))])
    assert sorted(after) == [2000, 2001, 2002, 2003]
    assert all(after[year] == pytest.approx(result) for year, result in before.items())
    assert before[2000] == (0, sum(r[4] == 2000 for r in rows), 0, None, None) and before[2002][2] > 0


def test_backtest_sends_each_rating_once_to_its_user(spark, monkeypatch):
    sent, add_up = [], backtest._user_sums
    monkeypatch.setattr(backtest, "_user_sums", lambda rows, *more: sent.extend(rows.collect()) or add_up(rows, *more))
    # The movie was first rated in 2000, so it has a bias in each of the four years after it.
    rows = [(u, 1, "g", 3.0 + u % 2, 2000 + u) for u in range(5)]
    table = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, tagset STRING, rating DOUBLE, year INT")
    assert yearly_backtest(table, 4.5).count() == 5
    assert sorted((r.user_id, len(r.biases)) for r in sent) == [(0, 4), (1, 4), (2, 3), (3, 2), (4, 1)]


def test_leaderboard_equals_separate_fits(spark, sf_small):
    train, test, _ = inputs.folds(spark, sf_small, attributes=True)
    keys = dict(models.LEADERBOARD_ORDER)
    for row in models.leaderboard_of(spark, train, test).collect():
        mode = "independent" if row.penalty is None else "sequential"
        fitted = AdditiveEffects(keys[row.method], penalty=row.penalty or 0.0, mode=mode).fit(train)
        assert tuple(score(fitted.transform(test)).first()) == (pytest.approx(row.rmse, rel=1e-10), row.n_scored, row.n_total)


def test_each_effect_is_fitted_once(small):
    model = AdditiveEffects(["movie_id", "user_id"], penalty=4.5).fit(small[0])
    for table in model.tables:
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan and "Join" not in plan
