"""Resumable monthly load: the year's delivery files appended one at a time, each exactly once.

Every file's cleaned rows are a load of their own in the travellers table, so
loading a file again replaces exactly what it wrote before. After each file a row
is appended to the load log; a restarted load skips the logged files and
reloads any file whose log row is missing, which at worst rewrites that
file's own partitions. Readers of the table see the seven traveller columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portlens.functions.columns import delivery_file_names
from portlens.operators.cleaning import clean_travellers
from portlens.plans.sql import YEAR_2016_TRAVELLERS_CTE, with_ctes
from portlens.session import new_work_dir
from portlens.sources.arrivals import require_all_months
from portlens.sources.lake import RERUN, read_travellers, write_travellers
from portlens.sources.tables import read_arrivals

LOAD_LOG_SCHEMA = StructType([StructField("delivery", StringType())])


def loaded_deliveries(spark: SparkSession, log_path: str) -> set[str]:
    """Deliveries recorded as loaded (one short row per file)."""
    try:
        log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return set()
        raise
    return {r[0] for r in log.distinct().collect()}


def load_delivery(spark: SparkSession, rows: DataFrame, delivery: str, table_path: str, log_path: str) -> None:
    """Clean one delivery's raw rows, replace its partitions of the table, then log it."""
    write_travellers(clean_travellers(rows), table_path, delivery, RERUN)
    spark.createDataFrame([(delivery,)], LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def load_year(
    spark: SparkSession,
    arrivals: DataFrame,
    year: int,
    table_path: str,
    log_path: str,
    stop_after: int | None = None,
) -> int:
    """Load the year's files not yet logged, in month order; returns how many were loaded.

    ``stop_after`` ends the run after that many files, as a stop would. Each
    file is read through a ``source_file`` filter, which Spark pushes into the
    scan: with deliveries stored as separate files or partitions (as they
    arrive), each load reads only its own file.
    """
    require_all_months(arrivals, year)
    done = loaded_deliveries(spark, log_path)
    loaded = 0
    for name in delivery_file_names(year):
        if name in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        load_delivery(spark, arrivals.where(F.col("source_file") == name), name, table_path, log_path)
        loaded += 1
    return loaded


def resume_monthly_load(spark: SparkSession, folder: str, year: int = 2016, root: str | None = None) -> DataFrame:
    """Load the year's files, stopping after five, then resume; return the table read back.

    The delivered table is read once and split by file, so that each load reads
    only its own part.
    """
    root = (root or new_work_dir(spark, "monthly-load")).rstrip("/")
    split = f"{root}/_deliveries"
    read_arrivals(spark, folder).hint("rebalance", "source_file").write.mode("overwrite").partitionBy("source_file").parquet(split)
    arrivals = spark.read.parquet(split)
    load_year(spark, arrivals, year, f"{root}/travellers", f"{root}/_loaded", stop_after=5)
    load_year(spark, arrivals, year, f"{root}/travellers", f"{root}/_loaded")
    return read_travellers(spark, f"{root}/travellers")


# In SQL: after the resumed load the table holds the year's cleaned travellers once.
RESUMED_LOAD_SQL = with_ctes(YEAR_2016_TRAVELLERS_CTE) + """
SELECT cicid, year, month, port, origin, age, gender FROM t
"""
