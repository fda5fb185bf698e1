"""Streaming daily admissions per port and arrival day, kept in an updatable table.

Arrival rows are read as a file stream in any order. Each admission record
(``source_file``, ``cicid``) is counted once: re-delivered copies are dropped
by a streaming deduplication whose state lives in the checkpoint. The counts
are a streaming aggregation emitted in update mode; every micro-batch merges
the changed (port, day) rows into the output table by key, as a new snapshot
labelled with the stream and the batch. A restart may repeat the last batch: if
its snapshot was committed, it is skipped. A table belongs to the checkpoint
that it was begun with, since the counts go on from the state kept there.

There is no watermark: a record delivered weeks after its arrival day still
counts toward that day, and a copy arriving late is still recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from portlens.functions.columns import sas_date
from portlens.operators.cleaning import is_business
from portlens.session import new_work_dir
from portlens.streaming.snapshots import SnapshotTable, merge_by_key
from portlens.streaming.sources import arrival_stream, stream_id

DAILY_COUNTS_SCHEMA = StructType([
    StructField("port", StringType()),
    StructField("day", DateType()),
    StructField("arrivals", LongType()),
    StructField("business", LongType()),
])
DAILY_KEYS = ("port", "day")


def daily_counts_plan(stream: DataFrame) -> DataFrame:
    """Streaming plan: distinct records counted per (port, arrival day), business ones apart."""
    records = stream.select(
        "source_file",
        "cicid",
        F.col("i94port").alias("port"),
        sas_date("arrdate").alias("day"),
        is_business().alias("business"),
    )
    records = records.dropDuplicates(["source_file", "cicid"])
    return records.groupBy("port", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("arrivals"),
        F.count_if(F.col("business")).cast("bigint").alias("business"),
    )


def run_daily_counts(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> SnapshotTable:
    """Process every arrival file available under ``source`` and return the kept-current table."""
    table = SnapshotTable(spark, table_root, DAILY_COUNTS_SCHEMA)
    name = stream_id(checkpoint)
    if any(not label.startswith(f"{name}-") for label in table.labels()):
        raise ValueError(f"{table_root} was begun with another checkpoint than {checkpoint}")

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        if label in table.labels():
            updates.write.format("noop").mode("overwrite").save()  # the stream's state must still move on
            return
        # The batch is used twice by the merge; keep it so the stateful part runs once.
        updates = updates.persist()
        try:
            table.commit(merge_by_key(table.read(), updates, DAILY_KEYS), label)
        finally:
            updates.unpersist()

    stream = arrival_stream(spark, source, base_path, max_files_per_trigger)
    query = (
        daily_counts_plan(stream)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def stream_daily_port_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the delivered arrivals into daily (port, day) counts; return the kept table.

    The stream is run twice from the same checkpoint, the second run standing
    for a restart: it finds nothing new and changes nothing.
    """
    root = root or new_work_dir(spark, "daily-counts")
    for _ in range(2):
        table = run_daily_counts(
            spark, f"{folder.rstrip('/')}/{{arrivals.parquet}}", f"{root}/table", f"{root}/checkpoint", base_path=folder
        )
    return table.read()


DAILY_COUNTS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (source_file, cicid) source_file, cicid, i94port, arrdate, i94visa FROM arrivals
)
SELECT i94port AS port, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS day,
       count(*) AS arrivals, count(*) FILTER (WHERE i94visa = 1) AS business
FROM r GROUP BY ALL
"""
