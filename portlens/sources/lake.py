"""Reading and writing the Parquet lake.

Write modes:

* ``append``   - the default of the yearly build; running it twice stores every row twice;
* ``rerun``    - replaces only what the same load wrote before, so a rerun after a
  stop leaves exactly one copy; dimension tables are replaced whole;
* ``create``   - fails when the location already exists and leaves it untouched.

The last partition level of every table, ``load``, names what wrote its rows: a
year's build, one delivery, or one batch of a stream. All of them can share a
table, and none can replace the rows of another.

Partitioned tables are read back with their declared schema, so partition
values keep their type and text (port ``007`` stays ``'007'``, year stays an
integer) instead of being re-guessed from directory names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portlens.schemas import (
    AIRPORTS_SCHEMA,
    CITIES_SCHEMA,
    TRAVELLERS_COLUMNS,
    TRAVELLERS_PARTITIONS,
    TRAVELLERS_SCHEMA,
)
from portlens.session import shared_dir

APPEND = "append"
RERUN = "rerun"
LOAD_COLUMN = "load"
CREATE = "create"


def lake_paths(root: str) -> dict[str, str]:
    """Locations of the three lake tables under ``root``."""
    root = root.rstrip("/")
    return {
        "travellers": f"{root}/travellers",
        "cities": f"{root}/cities",
        "airports": f"{root}/airports",
    }


def _balanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    # Group each output partition's rows into few tasks (few files per
    # partition) while letting adaptive execution split a dominant port across
    # several tasks instead of sending it all to one.
    return df.hint("rebalance", *partition_cols)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = APPEND,
) -> None:
    """Write ``df`` partitioned by ``partition_cols`` (in that directory order)."""
    writer = _balanced(df, partition_cols).write.partitionBy(*partition_cols)
    if mode == APPEND:
        writer.mode("append").parquet(path)
    elif mode == RERUN:
        # Dynamic overwrite: only the partitions present in df are replaced, and
        # they are swapped in when the job commits, so a failed run shows nothing.
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == CREATE:
        writer.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def write_table(df: DataFrame, path: str, mode: str = APPEND) -> None:
    """Write a dimension table, as a single load.

    In ``rerun`` mode its rows are replaced whole. They are swapped when the
    write job commits, so a failed replacement leaves the old ones readable. A
    replacement without any row leaves them too.
    """
    write_partitioned(df.withColumn(LOAD_COLUMN, F.lit("sheet")), path, [LOAD_COLUMN], mode)


def vanished_partitions(rows: DataFrame, path: str, load: str) -> DataFrame | None:
    """An empty row for each partition that ``load`` wrote before and that ``rows`` no longer have."""
    spark = rows.sparkSession
    shared_dir(spark)
    try:
        table = spark.read.schema(StructType([*TRAVELLERS_SCHEMA, StructField(LOAD_COLUMN, StringType())])).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return None
    before = table.where(F.col(LOAD_COLUMN) == load).select(*TRAVELLERS_PARTITIONS).distinct()
    now = rows.select(*TRAVELLERS_PARTITIONS).distinct()
    same = [before[c].eqNullSafe(now[c]) for c in TRAVELLERS_PARTITIONS]
    gone = before.join(now, same, "left_anti").checkpoint()  # kept, since the table is about to be written
    return gone.select(*[F.col(f.name) if f.name in TRAVELLERS_PARTITIONS else F.lit(None).cast(f.dataType).alias(f.name) for f in TRAVELLERS_SCHEMA])


def write_travellers(df: DataFrame, path: str, load: str, mode: str = APPEND) -> None:
    """Write the traveller rows of one load, partitioned by port, year and load.

    In ``rerun`` mode, a partition that the load wrote before and no longer has is
    replaced by one row without an age, which no traveller lacks and readers skip.
    """
    rows = df.select(*TRAVELLERS_COLUMNS)
    gone = vanished_partitions(rows, path, load) if mode == RERUN else None
    rows = (rows.unionByName(gone) if gone is not None else rows).withColumn(LOAD_COLUMN, F.lit(load))
    write_partitioned(rows, path, (*TRAVELLERS_PARTITIONS, LOAD_COLUMN), mode)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_travellers(spark: SparkSession, path: str) -> DataFrame:
    """The travellers table, typed as declared; filters on port and year prune folders."""
    return read_partitioned(spark, path, TRAVELLERS_SCHEMA).where("age IS NOT NULL")


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """The cities table, typed as declared."""
    return read_partitioned(spark, path, CITIES_SCHEMA)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """The airports bridge table, typed as declared."""
    return read_partitioned(spark, path, AIRPORTS_SCHEMA)
