"""Data-quality checks that return DataFrames instead of printing.

Reporting and enforcing are kept apart: the ``*_report`` functions always
return rows, and the ``assert_*`` / ``require_*`` functions raise after the
caller has had the report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and non-NULL count of every column, one row per column, in one pass.

    NaN counts as a value. Columns: table_name, column_name, data_type, n_rows, n_valid.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_v{i}") for i, c in enumerate(df.columns)],
    )
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_v{i}").cast("bigint").alias("n_valid"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.inline(F.array(*cells)),
    ).select("table_name", "column_name", "data_type", "n_rows", "n_valid")


def completeness_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`completeness` of several named tables as one report."""
    return _union_all([completeness(df, name) for name, df in tables.items()])


def distinct_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: rows, distinct values (NULL counted as one value) and duplicates of ``column``.

    The per-value counts are combined map-side, so only one row per distinct
    value and task is shuffled.
    """
    per_value = df.groupBy(F.col(f"`{column}`")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
    )


def duplicate_report(checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """:func:`distinct_values` for each (table name, table, column); never fails.

    Each check reads only its own column; for profiling every column of a
    table at once, :func:`profile_columns` reads the table once instead.
    """
    return _union_all([distinct_values(df, name, col) for name, df, col in checks])


def profile_columns(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, non-NULL values, distinct values (NULL counted once) and duplicates of each column.

    One scan and one aggregation with a grouping set per column: every row
    contributes one (column, value) pair per column, counted map-side before
    the shuffle, so the table is read once however many columns are profiled.
    """
    columns = list(columns or df.columns)
    k = len(columns)
    quoted = [F.col(f"`{c}`") for c in columns]
    counts = df.groupingSets([[q] for q in quoted], *quoted).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")
    )
    # The grouping id of the set holding only column i has every bit set but i's.
    gid_of = {c: (1 << k) - 1 - (1 << (k - 1 - i)) for i, c in enumerate(columns)}
    name = F.lit(None).cast("string")
    present = F.lit(None).cast("boolean")
    for c, q in zip(columns, quoted):
        name = F.when(F.col("_gid") == gid_of[c], F.lit(c)).otherwise(name)
        present = F.when(F.col("_gid") == gid_of[c], q.isNotNull()).otherwise(present)
    per_column = counts.select(name.alias("column_name"), present.alias("_present"), "_n").groupBy(
        "column_name"
    ).agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_present"), F.col("_n")).otherwise(F.lit(0))).alias("n_valid"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    # Every column gets a row, with zeros when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    filled = names.join(per_column, "column_name", "left")
    zero = F.lit(0).cast("bigint")
    n_rows = F.coalesce(F.col("n_rows"), zero).cast("bigint")
    n_distinct = F.coalesce(F.col("n_distinct"), zero).cast("bigint")
    return filled.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        n_rows.alias("n_rows"),
        F.coalesce(F.col("n_valid"), zero).cast("bigint").alias("n_valid"),
        n_distinct.alias("n_distinct"),
        (n_rows - n_distinct).alias("n_duplicates"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, non-NULL values, distinct values and duplicates (one scan per table)."""
    return _union_all([profile_columns(df, name) for name, df in tables.items()])


def null_audit(tables: Mapping[str, DataFrame], allowed: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """NULL count of every column; a violation is a NULL in a column not on ``allowed``.

    ``allowed`` lists (table name, column name) pairs; columns are always keyed
    by table and column together.
    """
    report = completeness_report(tables)
    allow = F.lit(False)
    for table, column in allowed:
        allow = allow | ((F.col("table_name") == table) & (F.col("column_name") == column))
    n_null = (F.col("n_rows") - F.col("n_valid")).cast("bigint")
    return report.select(
        "table_name",
        "column_name",
        n_null.alias("n_null"),
        allow.alias("allowed"),
        ((n_null > 0) & ~allow).alias("violation"),
    )


def cardinality_difference(
    checks: Sequence[tuple[str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Signed difference of two distinct counts (NULL counted as a value) per named check."""
    sides = []
    for name, left, left_col, right, right_col in checks:
        for side, df, col in (("left", left, left_col), ("right", right, right_col)):
            sides.append(
                distinct_values(df, name, col).select(
                    F.col("table_name").alias("check"), F.lit(side).alias("side"), "n_distinct"
                )
            )
    counts = _union_all(sides).groupBy("check").agg(
        F.max(F.when(F.col("side") == "left", F.col("n_distinct"))).alias("n_left"),
        F.max(F.when(F.col("side") == "right", F.col("n_distinct"))).alias("n_right"),
    )
    return counts.select("check", "n_left", "n_right", (F.col("n_left") - F.col("n_right")).alias("difference"))


def _key_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def unique_violations(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Key values occurring on more than one row, with ``n_rows``; NULL counts as a value.

    ``key`` may be one column name or a list of names.
    """
    keys = _key_list(key)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


class UniqueKeyViolation(ValueError):
    """A key that must be unique repeats; ``violations`` holds the offending keys."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def assert_unique(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the (empty) violation report, or raise :class:`UniqueKeyViolation` carrying it."""
    violations = unique_violations(df, key)
    if not violations.isEmpty():
        raise UniqueKeyViolation(f"key {_key_list(key)} repeats", violations)
    return violations


SCHEMA_CHECK_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("expected_type", StringType()),
    StructField("found_type", StringType()),
    StructField("ok", BooleanType()),
])


def schema_check(spark: SparkSession, df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """One row per expected column: its expected and found type name and whether they agree.

    Reads only the schema (no data). Extra input columns are ignored; a missing
    column has a NULL ``found_type``.
    """
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(name, want, found.get(name), found.get(name) == want) for name, want in expected.items()]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


class SchemaMismatch(ValueError):
    """Input lacks a column or delivers it with another type; ``report`` holds the check."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def require_schema(spark: SparkSession, df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """:func:`schema_check`, raising :class:`SchemaMismatch` when any column fails."""
    report = schema_check(spark, df, expected)
    bad = [r["column_name"] for r in report.collect() if not r["ok"]]
    if bad:
        raise SchemaMismatch(f"input columns missing or mistyped: {', '.join(bad)}", report)
    return report
