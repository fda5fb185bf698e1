"""Delimited text sheets (the city demographics and airport codes files).

Columns are always bound by header name. A schema handed to Spark's CSV
reader binds by position and would silently mislabel a file whose columns
are reordered or widened, so sheets are read with every column a string and
then selected by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A sheet lacks a header the job needs."""


def read_sheet(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a delimited file with a header: every value a string, an empty field NULL.

    ``columns`` picks (and orders) columns by header name; missing headers raise
    :class:`MissingColumnError`. Quoted values may contain the separator or quotes.
    The text ``NA`` stays text.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{path}: no column(s) {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def read_city_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The city demographics sheet, ``;``-separated."""
    return read_sheet(spark, path, ";", columns)


def read_airport_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The airport codes sheet, ``,``-separated."""
    return read_sheet(spark, path, ",", columns)
