"""Small tables kept current by merging updates, with a commit log as the single source of truth.

Plain Parquet has no in-place update, so a kept-current table is stored as
snapshots, each in a folder of its own, plus an append-only commit log
(``<root>/_log``). A snapshot becomes visible only once its log row is
written. A run stopped between the two leaves a folder that no reader sees and
no later run touches. Every commit carries a label for what it merged, by which
a restarted writer knows what is done. Each snapshot is written and read back,
which also cuts the lineage of repeated merges.

Meant for tables bounded by their keys (ports, ports x days), not by the data
volume that feeds them, and for one writer at a time: the log is read once
per ``SnapshotTable`` and then kept up to date by its own commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LOG_SCHEMA = StructType([
    StructField("version", LongType()),
    StructField("label", StringType()),
    StructField("folder", StringType()),
])


class SnapshotTable:
    """A keyed table kept as committed snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log_path = f"{self.root}/_log"
        self._commits: dict[str, tuple[int, str]] | None = None

    def _committed(self) -> dict[str, tuple[int, str]]:
        """Version and folder of each label's last commit (one short row per commit)."""
        if self._commits is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).orderBy("version").collect()
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
                log = []
            self._commits = {r["label"]: (r["version"], r["folder"]) for r in log}
        return self._commits

    def labels(self) -> set[str]:
        """Labels of all commits."""
        return set(self._committed())

    def latest_label(self) -> str | None:
        """Label of the last commit, None before the first."""
        commits = self._committed()
        return max(commits, key=lambda label: commits[label][0], default=None)

    def read(self, label: str | None = None) -> DataFrame:
        """The snapshot committed as ``label``, by default the last; empty before the first commit."""
        label = self.latest_label() if label is None else label
        if label is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{self._committed()[label][1]}")

    def read_before(self, label: str) -> DataFrame:
        """The snapshot that ``label`` replaced; empty if it was the first."""
        commits = self._committed()
        earlier = [name for name in commits if commits[name][0] < commits[label][0]]
        return self.read(max(earlier, key=lambda name: commits[name][0])) if earlier else self.spark.createDataFrame([], self.schema)

    def commit(self, rows: DataFrame, label: str) -> DataFrame:
        """Write ``rows`` as a new snapshot and log it; returns the snapshot as read back."""
        folder = f"snapshot-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/{folder}")
        version = 1 + max((v for v, _ in self._committed().values()), default=0)
        self.spark.createDataFrame([(version, label, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._committed()[label] = (version, folder)
        return self.read(label)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition equating ``keys`` with NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_by_key(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not updated, plus all ``updates`` (NULL is a key value)."""
    kept = current.join(updates, null_safe_match(current, updates, keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))
