"""Streaming readers of arrival deliveries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def arrival_stream(
    spark: SparkSession,
    source: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arrival rows as a file stream of Parquet files under ``source`` (a folder, file or glob).

    The schema is taken from the files present when the stream starts (only
    their footers are read); later files must share it. ``base_path`` is the
    folder that holds ``source`` when ``source`` names files rather than a folder.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_id(checkpoint: str) -> str:
    """A name for the stream that keeps its progress in ``checkpoint``, the same at every restart."""
    return "stream-" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]
