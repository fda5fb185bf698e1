"""The daily dashboard of arrivals and departures, refreshed each morning with the records added the day before.

The dashboard holds one row per port and calendar day. A refresh counts only the
records added since the last one and adds them to the kept counts, as a new
snapshot labelled with the refresh day. Repeating a day changes nothing and
reports the same changes again, since they are the difference between two
snapshots. A run that was stopped leaves the last snapshot as it was.

The first refresh begins the dashboard with all records added before its day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from portlens.plans.movements import RECORD_KEY, port_day_movements
from portlens.session import new_work_dir
from portlens.sources.tables import read_arrivals
from portlens.streaming.snapshots import SnapshotTable, null_safe_match

DASHBOARD_SCHEMA = StructType([
    StructField("port", StringType()),
    StructField("day", DateType()),
    StructField("arrivals", LongType()),
    StructField("departures", LongType()),
])
CHECKS_SCHEMA = StructType([
    StructField("refresh_day", DateType()),
    *[StructField(name, LongType()) for name in ("n_rows", "n_records", "n_without_port", "n_without_departure", "n_unplaced")],
])
DEFAULT_DAY = datetime.date(2016, 6, 30)


class UnplacedRecords(ValueError):
    """New records lack the number or arrival day without which they can't be counted."""


def added_day() -> Column:
    """The day a record was added, NULL unless it is eight digits of a calendar date."""
    return F.when(F.col("dtadfile").rlike(r"\A[0-9]{8}\z"), F.try_to_date("dtadfile", "yyyyMMdd"))


def check_records(records: DataFrame, day: datetime.date) -> DataFrame:
    """One row: new rows, distinct records, and how many lack a port, a departure, or what places them."""
    return records.agg(
        F.lit(day).alias("refresh_day"), F.count("*").alias("n_rows"), F.count_distinct(F.struct(*RECORD_KEY)).alias("n_records"),
        F.count_if(F.col("i94port").isNull()).alias("n_without_port"), F.count_if(F.col("depdate").isNull()).alias("n_without_departure"),
        F.count_if(F.col("arrdate").isNull() | F.col("cicid").isNull() | F.col("source_file").isNull()).alias("n_unplaced"),
    )


class Dashboard:
    """The kept dashboard under ``root``, and the checks of every refresh."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, f"{root.rstrip('/')}/dashboard", DASHBOARD_SCHEMA)
        self.checks = SnapshotTable(spark, f"{root.rstrip('/')}/checks", CHECKS_SCHEMA)

    def refresh(self, arrivals: DataFrame, day: datetime.date) -> DataFrame:
        """Merge the records added up to ``day`` that are not in yet; returns the rows that this changed.

        Days left out since the last refresh are made up for. A day before the last
        refresh that had none of its own is part of a later one: it raises an error.
        """
        label, last = day.isoformat(), self.table.latest_label()
        if label not in self.table.labels():
            if last is None:
                last = (day - datetime.timedelta(days=1)).isoformat()
                self.table.commit(port_day_movements(arrivals.where(added_day() < F.lit(day))), last)
            if label < last:
                raise ValueError(f"the dashboard already holds the records up to {last}")
            self.merge(arrivals.where((added_day() > F.lit(last).cast("date")) & (added_day() <= F.lit(day))), day)
        return self.changes(day)

    def merge(self, records: DataFrame, day: datetime.date) -> None:
        """Check new records, then add their counts to the kept ones."""
        checks = self.checks.commit(self.checks.read().where(F.col("refresh_day") != F.lit(day)).unionByName(check_records(records, day)), day.isoformat())
        unplaced = checks.where(F.col("refresh_day") == F.lit(day)).first()["n_unplaced"]
        if unplaced:
            raise UnplacedRecords(f"{unplaced} records added up to {day} lack their number or arrival day")
        both = self.table.read().unionByName(port_day_movements(records))
        self.table.commit(both.groupBy("port", "day").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")), day.isoformat())

    def changes(self, day: datetime.date) -> DataFrame:
        """Rows that the refresh of ``day`` added or changed, with their counts after and before it."""
        after, before = self.table.read(day.isoformat()), self.table.read_before(day.isoformat())
        joined = after.join(before, null_safe_match(after, before, ["port", "day"]), "left")
        counts = [F.coalesce(before[c], F.lit(0)).alias(f"{c}_before") for c in ("arrivals", "departures")]
        rows = joined.select(*[after[c] for c in after.columns], *counts)
        return rows.where("arrivals <> arrivals_before OR departures <> departures_before")


def daily_dashboard_refresh(spark: SparkSession, folder: str, day: datetime.date = DEFAULT_DAY, root: str | None = None) -> DataFrame:
    """Refresh the dashboard for one day and return the rows that changed."""
    return Dashboard(spark, root or new_work_dir(spark, "dashboard")).refresh(read_arrivals(spark, folder), day)


DASHBOARD_REFRESH_SQL = """
WITH r AS (
    SELECT DISTINCT ON (source_file, cicid) i94port AS port, arrdate, depdate, CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) AS added
    FROM arrivals WHERE regexp_full_match(dtadfile, '[0-9]{8}')
), e AS (
    SELECT port, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS day, 1 AS a, 0 AS d, added FROM r
    UNION ALL
    SELECT port, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER), 0, 1, added FROM r WHERE depdate >= arrdate
)
SELECT port, day, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures,
       CAST(coalesce(sum(a) FILTER (WHERE added < DATE '2016-06-30'), 0) AS BIGINT) AS arrivals_before,
       CAST(coalesce(sum(d) FILTER (WHERE added < DATE '2016-06-30'), 0) AS BIGINT) AS departures_before
FROM e WHERE added <= DATE '2016-06-30' GROUP BY port, day HAVING count(*) FILTER (WHERE added = DATE '2016-06-30') > 0
"""
