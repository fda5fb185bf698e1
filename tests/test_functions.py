"""Column expressions on edge values."""

from __future__ import annotations

from pyspark.sql import functions as F

from portlens.functions.columns import (
    delivery_file_name,
    delivery_file_names,
    delivery_month,
    delivery_year,
    month_token,
    normalised_text,
    region_code,
    sas_date,
    token_count,
    truncated_long,
)


def _one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_region_code(spark):
    got = _one_column(spark, ["US-CA", "ZZ-U-A", "US-", "US", None], region_code)
    assert got == ["CA", "U", "", None, None]


def test_token_count(spark):
    assert _one_column(spark, ["US-CA", "ZZ-U-A", "US-", "US"], token_count) == [2, 3, 2, 1]


def test_truncated_long(spark):
    got = _one_column(spark, ["12.5", "abc", "1234.0", "-3.9", "n/a", "7", None, "1e40"], truncated_long)
    assert got == [12, None, 1234, -3, None, 7, None, None]


def test_month_token(spark):
    df = spark.createDataFrame([(2016, 4), (2015, 12), (2009, 1), (2016, 13)], "y int, m int")
    assert [r[0] for r in df.select(month_token("y", "m")).collect()] == ["apr16", "dec15", "jan09", None]


def test_delivery_names_round_trip(spark):
    names = delivery_file_names(2016)
    assert names[0] == "i94_jan16_sub.sas7bdat" and names[11] == "i94_dec16_sub.sas7bdat"
    assert delivery_file_name(2016, 4) == "i94_apr16_sub.sas7bdat"
    df = spark.createDataFrame([(n,) for n in names + ["other.csv"]], "f string")
    rows = df.select(delivery_year("f"), delivery_month("f")).collect()
    assert [tuple(r) for r in rows] == [(2016, m) for m in range(1, 13)] + [(None, None)]


def test_sas_date(spark):
    got = _one_column(spark, [0.0, 20454.0], sas_date, "double")
    assert [d.isoformat() for d in got] == ["1960-01-01", "2016-01-01"]


def test_normalised_text_keeps_accents(spark):
    got = _one_column(spark, ["  São Paulo ", "CÓRDOBA", "x\t"], normalised_text)
    assert got == ["são paulo", "córdoba", "x"]
