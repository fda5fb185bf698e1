"""Port and city profiles: volumes, concentration indices and median ages.

Port profiles read the travellers once: one aggregation with two grouping
sets counts travellers per (port[, year[, month]], origin) and per (..., age).
It is combined map-side before the shuffle, so a port holding a large share of
all rows is spread over many tasks by origin and age; the origin index and the
exact lower median are then read off those small counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.operators.stats import approx_median, herfindahl, lower_median_of_pairs
from portlens.plans import inputs
from portlens.plans.sql import (
    CITIES_CTE,
    CITY_PROFILE_CTE,
    PORT_PROFILE_CTE,
    TRAVELLERS_CTE,
    with_ctes,
)

# ---------------------------------------------------------------- pure plans


def count_origins(travellers: DataFrame) -> DataFrame:
    """Travellers per (port, origin); a NULL port is its own group."""
    return travellers.groupBy("port", "origin").agg(F.count(F.lit(1)).alias("count"))


def origin_concentration(origin_counts: DataFrame, keys: Sequence[str] = ("port",)) -> DataFrame:
    """Herfindahl index of origins per group of ``keys``, from (keys, origin, count) rows."""
    return origin_counts.groupBy(*keys).agg(herfindahl("count").alias("origins_diversity"))


def profile_ports(travellers: DataFrame, keys: Sequence[str] = ("port",)) -> DataFrame:
    """Per group of ``keys`` (non-NULL port): travellers, origin index, exact lower median age.

    One scan and one pass of grouping sets count the travellers per (keys,
    origin) and per (keys, age); a second aggregation per group reads the
    volume and the origin index off the origin counts and the lower median off
    the age histogram.
    """
    keys = list(keys)
    counts = (
        travellers.where(F.col("port").isNotNull())
        .groupingSets([[*keys, "origin"], [*keys, "age"]], *keys, "origin", "age")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping("age").alias("_origin_row"))
    )
    origin_row = F.col("_origin_row") == 1
    n = F.when(origin_row, F.col("n").cast("double"))
    ages = F.collect_list(F.when(~origin_row, F.struct(F.col("age").alias("v"), F.col("n").alias("n"))))
    per_group = counts.groupBy(*keys).agg(
        F.sum(F.when(origin_row, F.col("n"))).cast("bigint").alias("total_immigrants"),
        F.try_divide(F.sum(n * n), F.pow(F.sum(n), 2)).alias("origins_diversity"),
        lower_median_of_pairs(ages).cast("int").alias("immigrants_median_age"),
    )
    return per_group.select(*keys, "total_immigrants", "origins_diversity", "immigrants_median_age")


def approx_median_age(travellers: DataFrame, keys: Sequence[str] = ("port",)) -> DataFrame:
    """Approximate lower median age per group in one aggregation (rank error n/10000)."""
    return travellers.groupBy(*keys).agg(approx_median("age").cast("int").alias("median_age"))


def race_concentration(cities: DataFrame) -> DataFrame:
    """Herfindahl index of race counts per (city, state); repeats count twice."""
    return cities.groupBy("city", "state").agg(herfindahl("count").alias("race_diversity"))


def profile_cities(cities: DataFrame) -> DataFrame:
    """One row per city row: its city's race index and the row's median age.

    The index is aggregated per (city, state), combined map-side, and joined
    back to the rows on their city. That aggregate has one row per city, so
    Spark can broadcast it at run time and leave the rows where they are; even
    a city listed on a large share of all rows never lands in a single task.
    """
    index = race_concentration(cities)
    return cities.select("city", "state", F.col("median_age").alias("residents_median_age")).join(
        index, ["city", "state"], "inner"
    ).select("city", "state", "race_diversity", "residents_median_age")


# ---------------------------------------------------------------- jobs


def origin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned business travellers per port of entry and origin code."""
    return count_origins(inputs.travellers(spark, folder))


def origins_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Herfindahl concentration of origins per port (higher = less diverse)."""
    return origin_concentration(count_origins(inputs.travellers(spark, folder)))


def port_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per port: business travellers, origin concentration, median traveller age."""
    return profile_ports(inputs.travellers(spark, folder))


def port_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The port profile per arrival year."""
    return profile_ports(inputs.travellers(spark, folder), ("port", "year"))


def port_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The port profile per arrival year and month (late rows count in their arrival month)."""
    return profile_ports(inputs.travellers(spark, folder), ("port", "year", "month"))


def approx_port_median_age(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median traveller age per port (NULL port one group)."""
    return approx_median_age(inputs.travellers(spark, folder))


def race_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Herfindahl concentration of race categories per city."""
    return race_concentration(inputs.cities(spark, folder))


def city_profile(spark: SparkSession, folder: str) -> DataFrame:
    """City profile repeated once per race row: race concentration and median age."""
    return profile_cities(inputs.cities(spark, folder))


# ---------------------------------------------------------------- results stated in SQL

ORIGIN_COUNTS_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT port, origin, count(*) AS "count" FROM t GROUP BY port, origin
"""

ORIGINS_DIVERSITY_SQL = with_ctes(TRAVELLERS_CTE) + """
, oc AS (SELECT port, origin, count(*) AS n FROM t GROUP BY port, origin)
SELECT port, sum(CAST(n AS DOUBLE) * n) / pow(sum(CAST(n AS DOUBLE)), 2) AS origins_diversity
FROM oc GROUP BY port
"""

PORT_PROFILE_SQL = with_ctes(TRAVELLERS_CTE, PORT_PROFILE_CTE) + """
SELECT port, total_immigrants, origins_diversity, immigrants_median_age FROM r
"""

RACE_DIVERSITY_SQL = with_ctes(CITIES_CTE, CITY_PROFILE_CTE) + """
SELECT city, state, race_diversity FROM rd
"""

CITY_PROFILE_SQL = with_ctes(CITIES_CTE, CITY_PROFILE_CTE) + """
SELECT city, state, race_diversity, residents_median_age FROM p
"""

PORT_YEAR_PROFILE_SQL = with_ctes(TRAVELLERS_CTE) + """
, oc AS (SELECT port, year, origin, count(*) AS n FROM t WHERE port IS NOT NULL GROUP BY ALL)
, od AS (SELECT port, year, CAST(sum(n) AS BIGINT) AS total_immigrants,
                sum(CAST(n AS DOUBLE) * n) / pow(sum(CAST(n AS DOUBLE)), 2) AS origins_diversity
         FROM oc GROUP BY port, year)
, md AS (SELECT port, year, CAST(quantile_disc(age, 0.5) AS INTEGER) AS immigrants_median_age
         FROM t WHERE port IS NOT NULL GROUP BY port, year)
SELECT od.port, od.year, total_immigrants, origins_diversity, immigrants_median_age
FROM od JOIN md ON od.port = md.port AND od.year = md.year
"""

PORT_MONTH_PROFILE_SQL = with_ctes(TRAVELLERS_CTE) + """
, oc AS (SELECT port, year, month, origin, count(*) AS n FROM t WHERE port IS NOT NULL GROUP BY ALL)
, od AS (SELECT port, year, month, CAST(sum(n) AS BIGINT) AS total_immigrants,
                sum(CAST(n AS DOUBLE) * n) / pow(sum(CAST(n AS DOUBLE)), 2) AS origins_diversity
         FROM oc GROUP BY port, year, month)
, md AS (SELECT port, year, month, CAST(quantile_disc(age, 0.5) AS INTEGER) AS immigrants_median_age
         FROM t WHERE port IS NOT NULL GROUP BY port, year, month)
SELECT od.port, od.year, od.month, total_immigrants, origins_diversity, immigrants_median_age
FROM od JOIN md ON od.port = md.port AND od.year = md.year AND od.month = md.month
"""

APPROX_PORT_MEDIAN_AGE_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT port, CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age FROM t GROUP BY port
"""
