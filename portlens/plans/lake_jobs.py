"""Building, checking and rebuilding the lake.

* ``build_*`` clean one input and write its table, then return the table as
  read back from storage.
* ``build_and_check_lake`` builds all three tables and reports, per column,
  rows, non-NULL values and duplicates of what was written.
* The rerunnable build replaces only what the same year's build wrote, and the
  dimension tables, so a rerun after a stop leaves one copy.

Jobs that take no output location write into a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.operators.cleaning import clean_airports, clean_cities, clean_travellers
from portlens.operators.quality import column_profile
from portlens.plans.sql import AIRPORTS_CTE, CITIES_CTE, YEAR_2016_TRAVELLERS_CTE, with_ctes
from portlens.session import new_work_dir
from portlens.schemas import ARRIVAL_FILE_VARIABLES, CITY_SHEET_COLUMNS, CITY_SHEET_TITLE_HEADERS
from portlens.sources.arrivals import monthly_file_paths, require_all_months, require_files, year_deliveries
from portlens.sources.lake import (
    APPEND,
    CREATE,
    RERUN,
    lake_paths,
    read_airports,
    read_cities,
    read_travellers,
    write_table,
    write_travellers,
)
from portlens.sources.sas import decode_sas_files, sas_schema
from portlens.sources.sheets import read_airport_csv, read_city_csv
from portlens.sources.tables import read_airport_sheet, read_arrivals, read_city_sheet

DEFAULT_YEAR = 2016
#: What the traveller build reads of a monthly file.
TRAVELLER_VARIABLES = ("cicid", "i94yr", "i94mon", "i94cit", "i94port", "i94bir", "i94visa", "gender")


# ---------------------------------------------------------------- table builds


def yearly_travellers(arrivals: DataFrame, year: int) -> DataFrame:
    """Cleaned travellers of the year's twelve delivery files; fails when a month is missing."""
    require_all_months(arrivals, year)
    return clean_travellers(year_deliveries(arrivals, year))


def write_yearly_travellers(arrivals: DataFrame, year: int, path: str, mode: str = APPEND) -> None:
    """Build the year's travellers and write them partitioned by port, then year."""
    write_travellers(yearly_travellers(arrivals, year), path, f"year-{year}", mode)


def write_cities(sheet: DataFrame, path: str, mode: str = APPEND) -> None:
    """Clean the city sheet and write the cities table."""
    write_table(clean_cities(sheet), path, mode)


def write_airports(sheet: DataFrame, path: str, mode: str = APPEND) -> None:
    """Clean the airport sheet and write the airports bridge table."""
    write_table(clean_airports(sheet), path, mode)


def write_lake(spark: SparkSession, folder: str, root: str, year: int = DEFAULT_YEAR, mode: str = APPEND) -> dict:
    """Build all three lake tables under ``root`` from the delivered tables in ``folder``."""
    paths = lake_paths(root)
    write_yearly_travellers(read_arrivals(spark, folder), year, paths["travellers"], mode)
    write_cities(read_city_sheet(spark, folder), paths["cities"], mode)
    write_airports(read_airport_sheet(spark, folder), paths["airports"], mode)
    return paths


def read_lake(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three lake tables under ``root``, typed as declared."""
    paths = lake_paths(root)
    return {
        "travellers": read_travellers(spark, paths["travellers"]),
        "cities": read_cities(spark, paths["cities"]),
        "airports": read_airports(spark, paths["airports"]),
    }


def city_sheet_mapping(sheet: DataFrame) -> dict[str, str]:
    """Header mapping of a city sheet: the published title-case headers or the lake spelling."""
    return CITY_SHEET_TITLE_HEADERS if "State Code" in sheet.columns else CITY_SHEET_COLUMNS


def build_lake_from_files(
    spark: SparkSession,
    monthly_folder: str,
    cities_csv: str,
    airports_csv: str,
    root: str,
    year: int = DEFAULT_YEAR,
    mode: str = APPEND,
) -> dict:
    """Build the three lake tables from the files as delivered.

    Inputs: the year's twelve monthly SAS files in ``monthly_folder`` (decoded
    one task per file), the ``;``-separated city sheet and the ``,``-separated
    airport sheet. Monthly files may differ in variables that travellers don't need.
    A missing file fails the build before anything is written, one that lacks a
    needed variable before any traveller is. Returns the table locations under ``root``.
    """
    files = monthly_file_paths(monthly_folder, year)
    require_files(files)
    wanted = [v for v in ARRIVAL_FILE_VARIABLES if v[0] in TRAVELLER_VARIABLES]
    arrivals = decode_sas_files(spark, files, sas_schema(wanted))
    paths = lake_paths(root)
    write_travellers(clean_travellers(arrivals), paths["travellers"], f"year-{year}", mode)
    city_sheet = read_city_csv(spark, cities_csv)
    write_table(clean_cities(city_sheet, city_sheet_mapping(city_sheet)), paths["cities"], mode)
    write_airports(read_airport_csv(spark, airports_csv), paths["airports"], mode)
    return paths


# ---------------------------------------------------------------- jobs


def build_travellers(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, root: str | None = None) -> DataFrame:
    """Build the year's business-traveller table (partitioned by port, year) and read it back."""
    path = lake_paths(root or new_work_dir(spark, "lake"))["travellers"]
    write_yearly_travellers(read_arrivals(spark, folder), year, path)
    return read_travellers(spark, path)


def build_cities(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the city demographics table and read it back."""
    path = lake_paths(root or new_work_dir(spark, "lake"))["cities"]
    write_cities(read_city_sheet(spark, folder), path)
    return read_cities(spark, path)


def build_airports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the airport bridge table and read it back."""
    path = lake_paths(root or new_work_dir(spark, "lake"))["airports"]
    write_airports(read_airport_sheet(spark, folder), path)
    return read_airports(spark, path)


def build_and_check_lake(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, root: str | None = None) -> DataFrame:
    """Build the lake, read it back and report rows, values and duplicates per column.

    The report is also stored next to the tables (``quality_report``); it never
    fails the run, whatever it shows.
    """
    root = root or new_work_dir(spark, "lake")
    write_lake(spark, folder, root, year)
    report = column_profile(read_lake(spark, root))
    report_path = f"{root.rstrip('/')}/quality_report"
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def rebuild_lake_rerunnable(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, root: str | None = None
) -> DataFrame:
    """Run the whole build twice in rerunnable mode and return the travellers read back.

    The second run stands for a restart after a stop: it replaces the
    partitions and tables the first one wrote, so no row is doubled.
    """
    root = root or new_work_dir(spark, "lake")
    for _ in range(2):
        write_lake(spark, folder, root, year, mode=RERUN)
    return read_travellers(spark, lake_paths(root)["travellers"])


def lake_append_rerun(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, root: str | None = None) -> DataFrame:
    """Run the default (append) yearly build twice into one location: every row stored twice."""
    path = lake_paths(root or new_work_dir(spark, "lake"))["travellers"]
    arrivals = read_arrivals(spark, folder)
    for _ in range(2):
        write_yearly_travellers(arrivals, year, path, APPEND)
    return read_travellers(spark, path)


class TableExistsError(RuntimeError):
    """A create-once write found its location taken."""


def create_cities_once(sheet: DataFrame, path: str) -> None:
    """Create the cities table at ``path``; raise :class:`TableExistsError` if it exists."""
    try:
        write_cities(sheet, path, CREATE)
    except Exception as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            raise TableExistsError(f"{path} already exists") from err
        raise


def lake_create_once(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the cities table, then show that a second creation fails and changes nothing."""
    path = lake_paths(root or new_work_dir(spark, "lake"))["cities"]
    sheet = read_city_sheet(spark, folder)
    create_cities_once(sheet, path)
    try:
        create_cities_once(sheet, path)
    except TableExistsError:
        pass
    else:
        raise RuntimeError("second creation of the cities table did not fail")
    return read_cities(spark, path)


def travellers_partition_roundtrip(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, root: str | None = None
) -> DataFrame:
    """Write the year's travellers partitioned by port then year and read them back typed."""
    path = lake_paths(root or new_work_dir(spark, "roundtrip"))["travellers"]
    write_travellers(yearly_travellers(read_arrivals(spark, folder), year), path, CREATE)
    return read_travellers(spark, path)


def busiest_port(travellers: DataFrame) -> str | None:
    """The non-NULL port with the most rows (ties: smallest code)."""
    row = (
        travellers.where(F.col("port").isNotNull())
        .groupBy("port")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("port"))
        .first()
    )
    return row["port"] if row else None


def travellers_of(spark: SparkSession, path: str, port: str, year: int) -> DataFrame:
    """Rows of one port and year, reading only that partition folder."""
    return read_travellers(spark, path).where((F.col("port") == port) & (F.col("year") == year))


def travellers_for_port_year(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, root: str | None = None
) -> DataFrame:
    """One port's travellers for one year, from the partitioned table (busiest port)."""
    path = lake_paths(root or new_work_dir(spark, "lake"))["travellers"]
    write_yearly_travellers(read_arrivals(spark, folder), year, path)
    port = busiest_port(read_travellers(spark, path))
    if port is None:
        return read_travellers(spark, path).where(F.lit(False))
    return travellers_of(spark, path, port, year)


# ---------------------------------------------------------------- results stated in SQL

BUILD_TRAVELLERS_SQL = with_ctes(YEAR_2016_TRAVELLERS_CTE) + """
SELECT cicid, year, month, port, origin, age, gender FROM t
"""

BUILD_CITIES_SQL = with_ctes(CITIES_CTE) + """
SELECT city, state, median_age, male_population, female_population, total_population, foreign_born,
       race, "count"
FROM c
"""

BUILD_AIRPORTS_SQL = with_ctes(AIRPORTS_CTE) + """
SELECT iata_code, region, municipality FROM a
"""

LAKE_APPEND_RERUN_SQL = with_ctes(YEAR_2016_TRAVELLERS_CTE) + """
SELECT cicid, year, month, port, origin, age, gender FROM t
UNION ALL
SELECT cicid, year, month, port, origin, age, gender FROM t
"""

TRAVELLERS_FOR_PORT_YEAR_SQL = with_ctes(YEAR_2016_TRAVELLERS_CTE) + """
, busiest AS (
    SELECT port FROM t WHERE port IS NOT NULL GROUP BY port ORDER BY count(*) DESC, port ASC LIMIT 1
)
SELECT cicid, year, month, port, origin, age, gender FROM t
WHERE port = (SELECT port FROM busiest) AND year = 2016
"""


def _lake_profile_sql() -> str:
    tables = {
        "travellers": ("t", ["cicid", "year", "month", "port", "origin", "age", "gender"]),
        "cities": ("c", ["city", "state", "median_age", "male_population", "female_population",
                         "total_population", "foreign_born", "race", "count"]),
        "airports": ("a", ["iata_code", "region", "municipality"]),
    }
    parts = []
    for table, (alias, cols) in tables.items():
        for name in cols:
            distinct = f'(SELECT count(*) FROM (SELECT DISTINCT "{name}" FROM {alias}))'
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
                f'count("{name}") AS n_valid, {distinct} AS n_distinct, count(*) - {distinct} AS n_duplicates '
                f"FROM {alias}"
            )
    return with_ctes(YEAR_2016_TRAVELLERS_CTE, CITIES_CTE, AIRPORTS_CTE) + "\n" + "\nUNION ALL\n".join(parts)


BUILD_AND_CHECK_LAKE_SQL = _lake_profile_sql()
