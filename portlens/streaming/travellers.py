"""Streaming load of business travellers into the lake, with a quarantine for rejected rows.

Arrival rows are read as a file stream in any order and split by the yearly
build's rules: kept rows are cleaned and appended to the travellers table
(partitioned by port, then year); rejected business rows go to a quarantine
table with the first rule they fail. Rows of other visa classes go nowhere.

Each micro-batch is a load of its own in both tables, named for the stream and
the batch. A batch that is repeated after a stop replaces what it wrote before,
so nothing is lost or doubled, and other writers may share the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.operators.cleaning import is_business, kept_traveller, project_travellers, rejection_reason
from portlens.plans.sql import TRAVELLERS_CTE, with_ctes
from portlens.session import new_work_dir
from portlens.sources.lake import LOAD_COLUMN, RERUN, read_travellers, write_travellers
from portlens.streaming.sources import arrival_stream, stream_id

QUARANTINE_COLUMNS = ("source_file", "cicid", "i94yr", "i94mon", "i94port", "i94cit", "i94bir", "gender", "reason")


def kept_rows(stream: DataFrame) -> DataFrame:
    """Arrival rows the yearly build keeps, in lake columns."""
    return project_travellers(stream.where(kept_traveller()))


def rejected_rows(stream: DataFrame) -> DataFrame:
    """Business arrival rows the build rejects, with the first rule they fail."""
    return (
        stream.where(is_business())
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def run_travellers_stream(
    spark: SparkSession,
    source: str,
    travellers_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every arrival file available under ``source``; returns when all are committed."""
    stream_name = stream_id(checkpoint_root)

    def load_batch(rows: DataFrame, batch: int) -> None:
        load = f"{stream_name}-{batch}"
        write_travellers(kept_rows(rows), travellers_path, load, RERUN)
        rejected_rows(rows).write.mode("overwrite").parquet(f"{quarantine_path}/{LOAD_COLUMN}={load}")

    arrival_stream(spark, source, base_path, max_files_per_trigger).writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_root
    ).trigger(availableNow=True).start().awaitTermination()


def stream_travellers_to_lake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the delivered arrivals into the travellers table and quarantine; return the table.

    The load is started twice from the same checkpoint, the second start
    standing for a restart: it finds nothing new and writes nothing.
    """
    root = root or new_work_dir(spark, "stream-lake")
    for _ in range(2):
        run_travellers_stream(
            spark,
            f"{folder.rstrip('/')}/{{arrivals.parquet}}",
            f"{root}/travellers",
            f"{root}/quarantine",
            f"{root}/checkpoints",
            base_path=folder,
        )
    return read_travellers(spark, f"{root}/travellers")


# In SQL: the table after the load holds the cleaned travellers of every delivered file.
STREAMED_TRAVELLERS_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT cicid, year, month, port, origin, age, gender FROM t
"""
