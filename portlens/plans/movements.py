"""Daily movements and stays: records deduplicated, then counted per port and day.

An admission record is one (source_file, cicid) pair; re-delivered copies are
exact, so each record is first reduced to one row on its key (a shuffle on a
near-unique key, with no hot value), keeping only the few columns the counts
need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portlens.functions.columns import sas_date
from portlens.operators.cleaning import is_business
from portlens.operators.stats import lower_median_of_pairs
from portlens.sources.tables import read_arrivals

RECORD_KEY = ("source_file", "cicid")


def unique_records(arrivals: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (source_file, cicid) record, with ``columns`` besides the key.

    The kept values are the smallest ``columns`` tuple of the key's rows (all
    equal for exact copies), chosen by one hash aggregation that is combined
    map-side before the shuffle.
    """
    first = arrivals.groupBy(*RECORD_KEY).agg(F.min(F.struct(*columns)).alias("_r"))
    return first.select(*RECORD_KEY, *[F.col(f"_r.{c}").alias(c) for c in columns])


def port_day_movements(arrivals: DataFrame) -> DataFrame:
    """Records arriving and departing per (port, calendar day); all visa classes.

    Departures that are NULL or precede the arrival are ignored. Each record
    yields one arrival event and at most one departure event, and the events
    are counted in one aggregation (combined map-side, so a busy port costs one
    row per day and task).
    """
    records = unique_records(arrivals, ["i94port", "arrdate", "depdate"])
    valid_departure = F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    events = records.select(
        F.col("i94port").alias("port"),
        F.inline(
            F.array(
                F.struct(sas_date("arrdate").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")),
                F.struct(
                    F.when(valid_departure, sas_date("depdate")).alias("day"),
                    F.lit(0).alias("a"),
                    F.when(valid_departure, F.lit(1)).otherwise(F.lit(0)).alias("d"),
                ),
            )
        ),
    ).where((F.col("a") + F.col("d")) > 0)
    return events.groupBy("port", "day").agg(
        F.sum("a").cast("bigint").alias("arrivals"),
        F.sum("d").cast("bigint").alias("departures"),
    )


def state_presence(arrivals: DataFrame) -> DataFrame:
    """Visitors staying per (state, calendar day), with and without a recorded departure.

    A stay adds one on its arrival day and takes one away after its departure day;
    running sums over these changes give every day's count. So a record costs two
    rows however long the stay, and only the result has a row per day. The state is
    the address's; records without one, or with the placeholder ``99``, are left
    out. A departure before the arrival counts as not recorded. The last day is
    the latest arrival day.
    """
    kept = arrivals.where(F.col("i94addr").isNotNull() & (F.col("i94addr") != "99") & F.col("arrdate").isNotNull())
    records = unique_records(kept, ["i94addr", "arrdate", "depdate"])
    left = F.coalesce(F.col("depdate") >= F.col("arrdate"), F.lit(False))
    event = lambda day, present, open_: F.struct(day.alias("day"), present.alias("present"), open_.alias("no_departure"))
    arrived = event(sas_date("arrdate"), left.cast("int"), (~left).cast("int"))
    gone = event(F.when(left, F.date_add(sas_date("depdate"), 1)), F.lit(-1), F.lit(0))
    events = records.select(F.col("i94addr").alias("state"), F.inline(F.array(arrived, gone))).where(F.col("day").isNotNull())
    changes = events.groupBy("state", "day").agg(F.sum("present").alias("present"), F.sum("no_departure").alias("no_departure"))
    last = kept.agg(F.max(sas_date("arrdate"))).scalar()
    order = Window.partitionBy("state").orderBy("day")
    counts = changes.select(
        "state", F.col("day").alias("since"), F.least(F.date_sub(F.lead("day").over(order), 1), last).alias("until"),
        F.sum("present").over(order).alias("present"), F.sum("no_departure").over(order).alias("no_departure"),
    ).where((F.col("since") <= F.col("until")) & (F.col("present") + F.col("no_departure") > 0))
    return counts.select("state", F.explode(F.sequence("since", "until")).alias("day"), "present", "no_departure")


def port_stays(arrivals: DataFrame) -> DataFrame:
    """Completed stays of business records per port: count, exact lower median and mean days."""
    records = unique_records(arrivals.where(is_business()), ["i94port", "arrdate", "depdate"])
    stays = records.where(
        F.col("i94port").isNotNull() & F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    ).select(F.col("i94port").alias("port"), (F.col("depdate") - F.col("arrdate")).try_cast("int").alias("stay"))
    hist = stays.groupBy("port", "stay").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.collect_list(F.struct(F.col("stay").alias("v"), F.col("n").alias("n")))
    return hist.groupBy("port").agg(
        F.sum("n").cast("bigint").alias("n_stays"),
        lower_median_of_pairs(pairs).cast("int").alias("median_stay"),
        (F.sum(F.col("stay") * F.col("n")) / F.sum(F.when(F.col("stay").isNotNull(), F.col("n")))).alias("mean_stay"),
    )


def approx_admissions(arrivals: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct admission numbers per non-NULL port (HyperLogLog++, relative sd ``rsd``)."""
    return (
        arrivals.where(F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port"))
        .agg(F.approx_count_distinct("admnum", rsd).cast("bigint").alias("approx_admissions"))
    )


# ---------------------------------------------------------------- jobs


def daily_port_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions arriving and departing per port and calendar day."""
    return port_day_movements(read_arrivals(spark, folder))


def visitors_present_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted visitors staying in each state on each calendar day."""
    return state_presence(read_arrivals(spark, folder))


def stay_length_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Length of stay of business travellers per port: count, median and mean days."""
    return port_stays(read_arrivals(spark, folder))


def approx_distinct_admissions_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct admission numbers per port, for fast volume dashboards."""
    return approx_admissions(read_arrivals(spark, folder))


# ---------------------------------------------------------------- results stated in SQL

DAILY_PORT_MOVEMENTS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (source_file, cicid) source_file, cicid, i94port, arrdate, depdate FROM arrivals
), e AS (
    SELECT i94port AS port, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS day, 1 AS a, 0 AS d FROM r
    UNION ALL
    SELECT i94port, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER), 0, 1 FROM r
    WHERE depdate IS NOT NULL AND depdate >= arrdate
)
SELECT port, day, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures
FROM e GROUP BY port, day
"""

VISITORS_PRESENT_PER_DAY_SQL = """
WITH r AS (
    SELECT DISTINCT ON (source_file, cicid) i94addr AS state,
           DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrived,
           CASE WHEN depdate >= arrdate THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS gone
    FROM arrivals WHERE i94addr IS NOT NULL AND i94addr <> '99'
), d AS (
    SELECT CAST(unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 DAY)) AS DATE) AS day FROM r
)
SELECT state, day, count(*) FILTER (WHERE gone >= day) AS present, count(*) FILTER (WHERE gone IS NULL) AS no_departure
FROM d JOIN r ON arrived <= day AND (gone >= day OR gone IS NULL)
GROUP BY state, day
"""

STAY_LENGTH_BY_PORT_SQL = """
WITH r AS (
    SELECT DISTINCT ON (source_file, cicid) source_file, cicid, i94port, arrdate, depdate
    FROM arrivals WHERE i94visa = 1
), s AS (
    SELECT i94port AS port, CAST(trunc(depdate - arrdate) AS INTEGER) AS stay FROM r
    WHERE i94port IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
)
SELECT port, count(*) AS n_stays, CAST(quantile_disc(stay, 0.5) AS INTEGER) AS median_stay,
       avg(stay) AS mean_stay
FROM s GROUP BY port
"""
