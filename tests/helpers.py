"""Comparison helpers: Spark results against SQL run by an independent engine."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("arrivals", "city_demographics", "airport_codes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"  # unlike NULL
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, datetime.datetime):
        return value.date()
    return value


def bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_rows, sql_rows, places: int = 6) -> None:
    got, want = bag(spark_rows, places), bag(sql_rows, places)
    if got != want:
        only_spark = list((got - want).items())[:5]
        only_sql = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}"
        )
