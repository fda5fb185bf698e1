"""Regression, rank correlation and intervals against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import duck
from portlens.operators.bootstrap import correlation_intervals
from portlens.operators.ranks import rank_correlation_matrix, value_ranks
from portlens.operators.regression import least_squares
from portlens.plans import analysis, studies
from portlens.schemas import FEATURES


def fitted(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ coefficients
    return coefficients, np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (left @ left) / (len(x) - x.shape[1]))


def mean_ranks(values):
    values = np.asarray(values)
    return np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_diversity_regression_equals_plain_least_squares(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = [r[2:] for r in duck(folder).sql(studies.CITY_OBSERVATIONS_SQL).fetchall() if None not in r]
    values = np.array(rows, float)
    coefficients, errors = fitted(values[:, 1:], values[:, 0])
    got = studies.diversity_regression(spark, folder)
    assert got.dtypes == [("term", "string"), ("coefficient", "double"), ("std_error", "double"), ("n_cities", "bigint")]
    got = got.collect()
    assert [r.term for r in got] == ["intercept", *studies.REGRESSION_TERMS] and {r.n_cities for r in got} == {len(rows)}
    np.testing.assert_allclose([r.coefficient for r in got], coefficients, rtol=1e-6)
    np.testing.assert_allclose([r.std_error for r in got], errors, rtol=1e-6)


def test_regression_without_enough_or_independent_terms(spark):
    frame = lambda rows: spark.createDataFrame(rows, "y double, a double, b double")
    for rows in ([], [(1.0, 1.0, 2.0)] * 2, [(float(i * i), float(i), 3.0 * i - 1) for i in range(9)], [(float(i), float(i * i), 5.1) for i in range(9)]):
        got = least_squares(frame(rows), "y", ["a", "b"]).collect()
        assert [(r.term, r.coefficient, r.std_error, r.n) for r in got] == [(t, None, None, len(rows)) for t in ("intercept", "a", "b")]
    exact = least_squares(frame([(1.0, 0.0, 0.0), (2.0, 1.0, 0.0), (4.0, 0.0, 1.0), (None, 1.0, 1.0)]), "y", ["a", "b"]).collect()
    assert [(round(r.coefficient, 9), r.std_error, r.n) for r in exact] == [(1, None, 3), (1, None, 3), (3, None, 3)]


def test_ranks_share_ties_across_ranges(spark):
    draw = np.random.default_rng(1)
    values = np.column_stack([draw.integers(0, 40, 3000), np.where(draw.random(3000) < 0.4, 7, draw.integers(0, 5000, 3000)), draw.random(3000)]).astype(float)
    rows = spark.createDataFrame(values.tolist(), "a double, b double, c double").repartition(6)
    ranks = {(r.column, r.value): r["rank"] for r in value_ranks(rows, ["a", "b"]).collect()}
    assert ranks == {(c, v): rank for k, c in enumerate("ab") for v, rank in zip(values[:, k].tolist(), mean_ranks(values[:, k]).tolist(), strict=True)}
    want = np.corrcoef([mean_ranks(values[:, k]) for k in range(3)])
    got = {(r.feature_x, r.feature_y): r.corr for r in rank_correlation_matrix(rows, ["a", "b", "c"]).collect()}
    np.testing.assert_allclose([got[x, y] for x in "abc" for y in "abc"], want.ravel(), atol=1e-9)


def test_intervals_agree_with_plain_redraws_and_repeat(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = analysis.correlation_confidence(spark, folder)
    assert got.dtypes == [("feature_x", "string"), ("feature_y", "string"), *[(c, "double") for c in ("pearson", "spearman", "low", "high")]]
    table = [r for r in duck(folder).sql(analysis.ANALYSIS_TABLE_SQL).fetchall() if None not in r]
    values, names = np.array([r[3:] for r in table], float), sorted({r[1:3] for r in table})
    own = [np.flatnonzero([r[1:3] == name for r in table]) for name in names]
    draw, redrawn = np.random.default_rng(0), []
    with np.errstate(all="ignore"):
        for _ in range(4000):
            redrawn.append(np.corrcoef(values[np.concatenate([own[c] for c in draw.integers(0, len(own), len(own))])].T))
        redrawn, plain = np.array(redrawn), np.corrcoef(values.T)
    rows = got.collect()
    place = {c: k for k, c in enumerate(FEATURES)}
    assert sorted((place[r.feature_x], place[r.feature_y]) for r in rows) == [(i, j) for i in range(5) for j in range(i + 1, 5)]
    for r in rows:
        i, j = place[r.feature_x], place[r.feature_y]
        seen = redrawn[:, i, j][np.isfinite(redrawn[:, i, j])]
        assert abs(r.pearson - plain[i, j]) < 1e-9
        assert abs(r.spearman - np.corrcoef(mean_ranks(values[:, i]), mean_ranks(values[:, j]))[0, 1]) < 1e-9
        assert (seen < r.low).mean() <= 0.05 and (seen <= r.low).mean() >= 0.005
        assert (seen > r.high).mean() <= 0.05 and (seen >= r.high).mean() >= 0.005
    assert rows == analysis.correlation_confidence(spark, folder).collect()


def test_intervals_skip_redraws_of_constant_features(spark):
    rows = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 2.0), ("b", 5.0, 5.0), ("b", 5.0, 5.0)], "city string, x double, y double")
    got = correlation_intervals(rows, ["x", "y"], ["city"], redraws=50).collect()
    assert [tuple(r) for r in got] == [("x", "y", 1.0, 1.0)]
    same = correlation_intervals(rows.withColumn("y", rows.x * 0 + 0.1), ["x", "y"], ["city"], redraws=50).collect()
    assert [tuple(r) for r in same] == [("x", "y", None, None)]
    assert correlation_intervals(rows.limit(0), ["x", "y"], ["city"]).count() == 0
