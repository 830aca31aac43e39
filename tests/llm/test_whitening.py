"""Whitening against numpy on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratinglab.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, rows int"


def _vectors(copies=40):
    rng = np.random.default_rng(4)
    values = rng.normal(0, 0.2, (60, 12)).astype(np.float32) * np.linspace(1, 3, 12, dtype=np.float32)
    return np.vstack([values, np.repeat(values[:1], copies, axis=0)])


def _table(spark, values):
    odd = [None, [0.1] * 11 + [None], [math.nan] * 12, [0.1] * 11 + [math.inf], [1.0], [], [1e30] * 12]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000 + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame([(i, v, "other", 1) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_numpy(spark, weigh_copies):
    values = _vectors()
    found = {r.vec_id: r for r in whitening.whiten(_table(spark, values), weigh_copies=weigh_copies).collect()}
    assert sorted(found) == list(range(len(values)))
    x = np.floor(values.astype(np.float64) * 1024).astype(np.int64) + 100_000
    fit_list = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit_list), fit_list.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(fit_list.T, bias=True))
    expected = (x - sums / n) @ components[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    got = np.array([found[i].whitened for i in range(len(values))])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-8)
    assert [found[i].deviation for i in range(len(values))] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found.values()} == {n}
    assert np.allclose(found[0].explained, variances[::-1][:8] / variances.sum())
    assert found[0].identity_error < 1e-9


def test_vectors_without_spread_have_no_components(spark):
    table = spark.createDataFrame([(i, [0.5, float(i % 2)], "", 1) for i in range(6)], SCHEMA)
    rows = whitening.whiten(table).collect()
    assert all(math.isclose(abs(r.whitened[0]), 1) and r.whitened[1] is None for r in rows)
    equal = whitening.whiten(table.where("vec_id % 2 = 0")).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in equal] == [(0, [None, None], [0.0, 0.0], None)] * 3
    assert whitening.whiten(table.limit(0)).collect() == []


def test_large_deviations_stay_exact():
    fitted = whitening.Whitening(3, [3 << 30, 0], np.eye(2), np.ones(2), 2.0)
    x = np.array([[0, 5], [1 << 29, 1]])
    exact = [sum((3 * int(v) - s) ** 2 for v, s in zip(row, fitted.sums)) for row in x]
    assert whitening._squared_deviation(x, fitted) == [d if d < 2**63 else None for d in exact]
