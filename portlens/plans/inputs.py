"""The cleaned inputs every analysis starts from, as lazy DataFrames.

These apply exactly the cleaning of the lake builds, without writing, so
analyses can run straight off the delivered tables and Spark can push their
filters and column choices into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portlens.operators.cleaning import clean_airports, clean_cities, clean_travellers
from portlens.sources.tables import read_airport_sheet, read_arrivals, read_city_sheet


def travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned business travellers over every delivered file (lake columns)."""
    return clean_travellers(read_arrivals(spark, folder))


def cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned city demographics rows (lake columns)."""
    return clean_cities(read_city_sheet(spark, folder))


def airports(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned airport bridge rows (lake columns)."""
    return clean_airports(read_airport_sheet(spark, folder))
