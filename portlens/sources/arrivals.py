"""Monthly arrival deliveries: one year as one table, every month required.

A year arrives as twelve files named ``i94_<mon><yy>_sub.sas7bdat``. Two layouts
are supported: separate files under a folder (read in one multi-path scan in
any Spark-readable format) and a combined table that records each row's file
in a ``source_file`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import delivery_file_names
from portlens.schemas import MONTHLY_INGEST_COLUMNS


class MissingDeliveryError(RuntimeError):
    """A month of the requested year has no delivery."""


def year_deliveries(arrivals: DataFrame, year: int) -> DataFrame:
    """Rows of ``arrivals`` whose ``source_file`` is one of the year's twelve files."""
    return arrivals.where(F.col("source_file").isin(delivery_file_names(year)))


def require_all_months(arrivals: DataFrame, year: int) -> None:
    """Raise :class:`MissingDeliveryError` unless each of the year's twelve files has rows.

    Reads only the ``source_file`` column, pre-filtered at the scan, and brings at
    most twelve names back to the driver.
    """
    expected = delivery_file_names(year)
    found_row = year_deliveries(arrivals, year).agg(F.collect_set("source_file").alias("files")).first()
    found = set(found_row["files"] or []) if found_row else set()
    missing = [f for f in expected if f not in found]
    if missing:
        raise MissingDeliveryError(f"no rows for {len(missing)} month(s) of {year}: {', '.join(missing)}")


def monthly_ingest(
    arrivals: DataFrame, year: int, columns: Sequence[str] = MONTHLY_INGEST_COLUMNS
) -> DataFrame:
    """One year of arrivals as one table: all twelve months required, no row filtered.

    Values are returned as delivered, NULLs and exact repeats included.
    """
    require_all_months(arrivals, year)
    return year_deliveries(arrivals, year).select(*columns)


def require_files(paths: Sequence[str]) -> None:
    """Raise :class:`MissingDeliveryError` unless every path names an existing file.

    Asks the file system for metadata only (local, HDFS, S3 or GCS URIs).
    """
    import pyarrow.fs as pafs

    from portlens.sources.sas import arrow_location

    missing = []
    for path in paths:
        fs, inner = arrow_location(path)
        if fs.get_file_info(inner).type != pafs.FileType.File:
            missing.append(path)
    if missing:
        raise MissingDeliveryError(f"missing delivery file(s): {', '.join(missing)}")


def monthly_file_paths(folder: str, year: int) -> list[str]:
    """Paths of the year's twelve delivery files under ``folder``."""
    return [f"{folder.rstrip('/')}/{name}" for name in delivery_file_names(year)]


def read_monthly_projected(
    spark: SparkSession,
    folder: str,
    year: int,
    columns: Sequence[str] = MONTHLY_INGEST_COLUMNS,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the year's twelve files one by one, keep ``columns`` of each, and stack them by name.

    For deliveries whose files differ in their other columns: each month is
    projected first, so only the wanted columns must agree. A missing month, or
    a month lacking a wanted column, fails the read.
    """
    months = []
    for path in monthly_file_paths(folder, year):
        df = spark.read.format(fmt).options(**options).load(path)
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", F.lit(path.rsplit("/", 1)[-1]))
        months.append(df.select(*columns))
    return reduce(DataFrame.unionByName, months)
