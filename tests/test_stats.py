"""Statistical operators: concentration index, medians, correlation, top-k."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portlens.operators.stats import (
    correlation_matrix,
    herfindahl,
    lower_median,
    top_k,
    top_k_per_group,
)


def _index(spark, weights):
    df = spark.createDataFrame([("g", w) for w in weights], "g string, n long")
    return df.groupBy("g").agg(herfindahl("n").alias("h")).first()["h"]


def test_herfindahl_edges(spark):
    assert _index(spark, [2, 1, 1]) == pytest.approx(0.375)
    assert _index(spark, [0]) is None
    assert _index(spark, [1, None]) is None
    assert _index(spark, [50000, 50000]) == pytest.approx(0.5)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=1, max_value=10**6), min_size=1, max_size=12), st.integers(1, 50))
def test_herfindahl_bounds_and_scale(spark, weights, factor):
    h = _index(spark, weights)
    assert 1 / len(weights) - 1e-12 <= h <= 1 + 1e-12
    assert _index(spark, [w * factor for w in weights]) == pytest.approx(h)


def test_lower_median(spark):
    df = spark.createDataFrame(
        [("a", v) for v in (10, 20, 30, 40)] + [("b", v) for v in (5, 1, 3)] + [("c", None), ("c", 7)],
        "g string, v int",
    )
    got = {r["g"]: r["m"] for r in lower_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 20, "b": 3, "c": 7}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=-5, max_value=120), min_size=1, max_size=60))
def test_lower_median_matches_sorting(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    got = lower_median(df, ["g"], "v", "m").first()["m"]
    assert got == sorted(values)[math.ceil(len(values) / 2) - 1]


def test_correlation_undefined_cases(spark):
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    m = {(r[0], r[1]): r[2] for r in correlation_matrix(constant, ["x", "y"]).collect()}
    assert m[("x", "x")] == 1.0 and m[("y", "y")] == 1.0
    assert m[("x", "y")] is None and m[("y", "x")] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    m = {(r[0], r[1]): r[2] for r in correlation_matrix(single, ["x", "y"]).collect()}
    assert m[("x", "y")] is None


def test_correlation_drops_rows_with_null_and_is_symmetric(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 1.0), (2.0, 4.1, 0.0), (3.0, 5.9, 2.0), (None, 100.0, 3.0), (4.0, 8.2, 1.0)],
        "a double, b double, c double",
    )
    m = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for x in "abc":
        for y in "abc":
            assert m[(x, y)] == pytest.approx(m[(y, x)])
    import numpy as np

    clean = np.array([[1.0, 2.0, 1.0], [2.0, 4.1, 0.0], [3.0, 5.9, 2.0], [4.0, 8.2, 1.0]])
    assert m[("a", "b")] == pytest.approx(np.corrcoef(clean[:, 0], clean[:, 1])[0, 1])


def test_top_k_is_total_and_numbered(spark):
    df = spark.createDataFrame([("x", 5), ("a", 5), ("b", 7), ("c", 1)], "k string, n int")
    rows = top_k(df, 3, [F.desc("n"), F.asc("k")]).collect()
    assert [(r["rank"], r["k"]) for r in rows] == [(1, "b"), (2, "a"), (3, "x")]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("p", o, n) for o, n in [(1, 5), (2, 9), (3, 5), (4, 1)]], "g string, o int, n int")
    rows = top_k_per_group(df, ["g"], 2, [F.desc("n"), F.asc("o")]).orderBy("rank").collect()
    assert [(r["rank"], r["o"]) for r in rows] == [(1, 2), (2, 1)]


def test_correlation_of_constant_columns_in_many_partitions_is_null(spark):
    for value in (0.1, 1 / 3, 37.7, 1e9 + 0.1):
        rows = spark.range(5000, numPartitions=13).select(F.lit(value).alias("x"), F.rand(1).alias("y"))
        assert [r[2] for r in correlation_matrix(rows, ["x", "y"]).collect()] == [1.0, None, None, 1.0]
