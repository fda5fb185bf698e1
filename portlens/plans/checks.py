"""Quality checks of the lake tables: completeness, duplicates, NULLs, cardinality, uniqueness.

The checks describe the three lake tables (travellers of one year, cities,
airports). They run on the cleaned tables exactly as the builds write them;
:func:`portlens.plans.lake_jobs.build_and_check_lake` runs the same checks on
the tables read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portlens.operators import quality
from portlens.plans import inputs
from portlens.plans.lake_jobs import DEFAULT_YEAR, yearly_travellers
from portlens.plans.sql import (
    AIRPORTS_CTE,
    CITIES_CTE,
    YEAR_2016_TRAVELLERS_CTE,
    with_ctes,
)
from portlens.sources.tables import read_arrivals

# NULLs are expected only in the traveller gender column.
ALLOWED_NULLS = (("travellers", "gender"),)


def lake_tables(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> dict[str, DataFrame]:
    """The three lake tables as the builds produce them."""
    return {
        "travellers": yearly_travellers(read_arrivals(spark, folder), year),
        "cities": inputs.cities(spark, folder),
        "airports": inputs.airports(spark, folder),
    }


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and non-NULL values of every lake column."""
    return quality.completeness_report(lake_tables(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and duplicates of travellers.port, travellers.cicid, airports.iata_code, cities.city."""
    t = lake_tables(spark, folder)
    return quality.duplicate_report([
        ("travellers", t["travellers"], "port"),
        ("travellers", t["travellers"], "cicid"),
        ("airports", t["airports"], "iata_code"),
        ("cities", t["cities"], "city"),
    ])


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every lake column, flagging any NULL outside the traveller gender column."""
    return quality.null_audit(lake_tables(spark, folder), ALLOWED_NULLS)


def cardinality_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ports vs airport codes, and distinct city names vs airport municipalities."""
    t = lake_tables(spark, folder)
    return quality.cardinality_difference([
        ("port_vs_iata_code", t["travellers"], "port", t["airports"], "iata_code"),
        ("city_vs_municipality", t["cities"], "city", t["airports"], "municipality"),
    ])


def cicid_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Traveller ids that occur on more than one row of the year's table, with their rows."""
    t = lake_tables(spark, folder)
    return quality.unique_violations(t["travellers"], "cicid")


def assert_unique_cicid(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce unique traveller ids: raises :class:`~portlens.operators.quality.UniqueKeyViolation`.

    The exception carries the violation report (the rows of
    :func:`cicid_violations`); with no repeated id the empty report is returned.
    """
    return quality.assert_unique(lake_tables(spark, folder)["travellers"], "cicid")


# ---------------------------------------------------------------- results stated in SQL

_LAKE_CTES = with_ctes(YEAR_2016_TRAVELLERS_CTE, CITIES_CTE, AIRPORTS_CTE)


def _completeness_sql() -> str:
    tables = {
        "travellers": ("t", [("cicid", "bigint"), ("year", "int"), ("month", "int"), ("port", "string"),
                             ("origin", "int"), ("age", "int"), ("gender", "string")]),
        "cities": ("c", [("city", "string"), ("state", "string"), ("median_age", "double"),
                         ("male_population", "bigint"), ("female_population", "bigint"),
                         ("total_population", "bigint"), ("foreign_born", "bigint"), ("race", "string"),
                         ("count", "bigint")]),
        "airports": ("a", [("iata_code", "string"), ("region", "string"), ("municipality", "string")]),
    }
    parts = []
    for table, (alias, cols) in tables.items():
        for name, dtype in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, "
                f'count(*) AS n_rows, count("{name}") AS n_valid FROM {alias}'
            )
    return _LAKE_CTES + "\n" + "\nUNION ALL\n".join(parts)


COMPLETENESS_REPORT_SQL = _completeness_sql()

NULL_AUDIT_SQL = f"""
SELECT table_name, column_name, n_rows - n_valid AS n_null,
       (table_name = 'travellers' AND column_name = 'gender') AS allowed,
       (n_rows - n_valid > 0 AND NOT (table_name = 'travellers' AND column_name = 'gender')) AS violation
FROM ({COMPLETENESS_REPORT_SQL})
"""

DUPLICATE_REPORT_SQL = _LAKE_CTES + """
SELECT 'travellers' AS table_name, 'port' AS column_name, (SELECT count(*) FROM t) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT port FROM t)) AS n_distinct,
       (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT port FROM t)) AS n_duplicates
UNION ALL
SELECT 'travellers', 'cicid', (SELECT count(*) FROM t),
       (SELECT count(*) FROM (SELECT DISTINCT cicid FROM t)),
       (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT cicid FROM t))
UNION ALL
SELECT 'airports', 'iata_code', (SELECT count(*) FROM a),
       (SELECT count(*) FROM (SELECT DISTINCT iata_code FROM a)),
       (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT iata_code FROM a))
UNION ALL
SELECT 'cities', 'city', (SELECT count(*) FROM c),
       (SELECT count(*) FROM (SELECT DISTINCT city FROM c)),
       (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT city FROM c))
"""

CARDINALITY_DIFFERENCE_SQL = _LAKE_CTES + """
SELECT 'port_vs_iata_code' AS "check",
       (SELECT count(*) FROM (SELECT DISTINCT port FROM t)) AS n_left,
       (SELECT count(*) FROM (SELECT DISTINCT iata_code FROM a)) AS n_right,
       (SELECT count(*) FROM (SELECT DISTINCT port FROM t))
           - (SELECT count(*) FROM (SELECT DISTINCT iata_code FROM a)) AS difference
UNION ALL
SELECT 'city_vs_municipality',
       (SELECT count(*) FROM (SELECT DISTINCT city FROM c)),
       (SELECT count(*) FROM (SELECT DISTINCT municipality FROM a)),
       (SELECT count(*) FROM (SELECT DISTINCT city FROM c))
           - (SELECT count(*) FROM (SELECT DISTINCT municipality FROM a))
"""

CICID_VIOLATIONS_SQL = with_ctes(YEAR_2016_TRAVELLERS_CTE) + """
SELECT cicid, count(*) AS n_rows FROM t GROUP BY cicid HAVING count(*) > 1
"""
