"""A per-port profile table kept current as monthly deliveries land.

Each delivery (one ``source_file``) is cleaned like the yearly build and
merged in: its (port, origin) counts are added to the kept counts, and the
profile rows of the ports it touched are recomputed from them and upserted.
Counts and profile are snapshot tables whose commit log also records which
delivery each snapshot absorbed, so a delivery processed again is skipped and
a run stopped partway resumes from the last committed delivery.

Both tables are bounded by ports x origins, whatever the delivery volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from portlens.functions.columns import to_int
from portlens.operators.cleaning import clean_travellers, kept_traveller
from portlens.operators.stats import herfindahl
from portlens.plans.sql import PORT_PROFILE_CTE, TRAVELLERS_CTE, with_ctes
from portlens.session import new_work_dir
from portlens.sources.tables import read_arrivals
from portlens.streaming.snapshots import SnapshotTable, merge_by_key

COUNTS_SCHEMA = StructType([
    StructField("port", StringType()),
    StructField("origin", IntegerType()),
    StructField("n", LongType()),
])
PROFILE_SCHEMA = StructType([
    StructField("port", StringType()),
    StructField("total_immigrants", LongType()),
    StructField("origins_diversity", DoubleType()),
])


class PortProfileStore:
    """Kept (port, origin) counts and the per-port profile under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.counts = SnapshotTable(spark, f"{root.rstrip('/')}/origin_counts", COUNTS_SCHEMA)
        self.profile = SnapshotTable(spark, f"{root.rstrip('/')}/profile", PROFILE_SCHEMA)

    def processed(self) -> set[str]:
        """Deliveries already merged (committed into both tables)."""
        return self.counts.labels() & self.profile.labels()

    def merge_delivery(self, rows: DataFrame, delivery: str) -> bool:
        """Merge one delivery's raw arrival rows; False when it was merged before."""
        return self.merge_counts(delivery_counts(rows), delivery)

    def merge_counts(self, delta: DataFrame, delivery: str) -> bool:
        """Merge one delivery's (port, origin, n) counts; False when it was merged before."""
        if delivery in self.processed():
            return False
        # The profile log is the commit point: a counts snapshot without a
        # matching profile snapshot is left over from a stopped run and redone.
        base = self.profile.latest_label()
        delta = delta.select("port", "origin", "n")
        if base is None:
            merged = delta
        else:
            merged = self.counts.read(base).unionByName(delta).groupBy("port", "origin").agg(
                F.sum("n").alias("n")
            )
        counts = self.counts.commit(merged.select("port", "origin", F.col("n").cast("bigint")), delivery)
        touched = delta.select("port").distinct()
        refreshed = (
            counts.join(touched, "port", "left_semi")
            .groupBy("port")
            .agg(
                F.sum("n").cast("bigint").alias("total_immigrants"),
                herfindahl("n").alias("origins_diversity"),
            )
        )
        self.profile.commit(merge_by_key(self.profile.read(), refreshed, ["port"]), delivery)
        return True

    def read(self) -> DataFrame:
        """The kept profile as last committed."""
        return self.profile.read()


def delivery_counts(rows: DataFrame) -> DataFrame:
    """Cleaned travellers of raw arrival rows counted per (port, origin), non-NULL ports only."""
    return (
        clean_travellers(rows)
        .where(F.col("port").isNotNull())
        .groupBy("port", "origin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def counts_by_delivery(arrivals: DataFrame) -> DataFrame:
    """(source_file, port, origin, n) for every delivery at once, in one scan and one aggregation."""
    kept = arrivals.where(kept_traveller() & F.col("i94port").isNotNull())
    return kept.groupBy("source_file", F.col("i94port").alias("port"), to_int("i94cit").alias("origin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def deliveries(arrivals: DataFrame) -> list[str]:
    """Distinct delivery names (one per monthly file; a short list)."""
    return sorted(r[0] for r in arrivals.select("source_file").distinct().collect())


def upsert_port_profile(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge every delivery into the kept port profile, one at a time; return the profile.

    The raw table is read once: every delivery's (port, origin) counts are
    computed in one aggregation and written partitioned by delivery, so each
    merge then reads only its own small partition.
    """
    root = (root or new_work_dir(spark, "port-profile")).rstrip("/")
    store = PortProfileStore(spark, root)
    staged = f"{root}/delivery_counts"
    counts_by_delivery(read_arrivals(spark, folder)).write.mode("overwrite").partitionBy("source_file").parquet(staged)
    per_delivery = spark.read.parquet(staged)
    for name in deliveries(per_delivery):
        store.merge_counts(per_delivery.where(F.col("source_file") == name), name)
    return store.read()


# In SQL: the kept profile equals the volume and origin index of all deliveries at once.
UPSERTED_PORT_PROFILE_SQL = with_ctes(TRAVELLERS_CTE, PORT_PROFILE_CTE) + """
SELECT port, total_immigrants, origins_diversity FROM od
"""
