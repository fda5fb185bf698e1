"""Readers of the delivered Parquet tables, addressed by a folder and a table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw admission records, one row per record in a monthly delivery."""
    return read_table(spark, folder, "arrivals")


def read_city_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The city demographics sheet, every column a string."""
    return read_table(spark, folder, "city_demographics")


def read_airport_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The airport codes sheet, every column a string."""
    return read_table(spark, folder, "airport_codes")
