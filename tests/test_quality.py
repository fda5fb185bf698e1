"""Quality checks: NULL as a value, enforcement by name or list, schema validation."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from portlens.operators import quality


def test_distinct_values_count_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "v int")
    row = quality.distinct_values(df, "t", "v").first()
    assert (row["n_rows"], row["n_distinct"], row["n_duplicates"]) == (3, 2, 1)


def test_text_compares_exactly(spark):
    df = spark.createDataFrame([("Alpha",), ("alpha",), ("Alpha ",), ("Alpha",)], "city string")
    row = quality.distinct_values(df, "cities", "city").first()
    assert (row["n_distinct"], row["n_duplicates"]) == (3, 1)


@pytest.mark.parametrize("key", ["k", ["k"]])
def test_assert_unique_by_name_or_list(spark, key):
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "k int, v string")
    with pytest.raises(quality.UniqueKeyViolation) as err:
        quality.assert_unique(dup, key)
    assert {(r["k"], r["n_rows"]) for r in err.value.violations.collect()} == {(1, 2), (None, 2)}
    unique = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert quality.assert_unique(unique, key).count() == 0


def test_null_audit_allows_listed_columns_only(spark):
    a = spark.createDataFrame([(None, "x"), ("M", None)], "gender string, port string")
    report = {(r["table_name"], r["column_name"]): r for r in quality.null_audit({"t": a}, [("t", "gender")]).collect()}
    assert report[("t", "gender")]["violation"] is False and report[("t", "gender")]["n_null"] == 1
    assert report[("t", "port")]["violation"] is True


def test_completeness_counts_nan_as_value(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    row = quality.completeness(df, "t").first()
    assert (row["data_type"], row["n_rows"], row["n_valid"]) == ("double", 3, 2)


def test_schema_check_fails_on_missing_or_mistyped(spark):
    schema = StructType([StructField("cicid", StringType()), StructField("extra", DoubleType())])
    df = spark.createDataFrame([], schema)
    expected = {"cicid": "double", "i94yr": "double"}
    with pytest.raises(quality.SchemaMismatch) as err:
        quality.require_schema(spark, df, expected)
    rows = {r["column_name"]: (r["found_type"], r["ok"]) for r in err.value.report.collect()}
    assert rows == {"cicid": ("string", False), "i94yr": (None, False)}


def test_cardinality_difference_is_signed(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("a",), ("a",), ("c",), ("d",), ("e",)], "y string")
    row = quality.cardinality_difference([("check", left, "x", right, "y")]).first()
    assert (row["n_left"], row["n_right"], row["difference"]) == (3, 4, -1)


def test_profile_columns_in_one_pass(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "b", 2.0), (None, "b", 2.0), (None, None, float("nan"))], "k int, s string, x double"
    )
    rows = {r["column_name"]: tuple(r)[2:] for r in quality.profile_columns(df, "t").collect()}
    # (n_rows, n_valid, n_distinct, n_duplicates)
    assert rows == {"k": (4, 2, 2, 2), "s": (4, 3, 3, 1), "x": (4, 3, 3, 1)}
    empty = quality.profile_columns(df.where("false"), "t").collect()
    assert sorted((r["column_name"], r["n_rows"], r["n_distinct"]) for r in empty) == [
        ("k", 0, 0), ("s", 0, 0), ("x", 0, 0)
    ]
