"""Places and names: which port lies nearest to a city, and which municipalities are misspelt city names.

Both find what the exact match of municipality and city name loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import region_code
from portlens.operators.nearest import nearest_places
from portlens.operators.spelling import close_spellings
from portlens.plans import inputs
from portlens.plans.sql import CITIES_CTE, TRAVELLERS_CTE, with_ctes
from portlens.sources.tables import read_airport_sheet


def located_sites(sheet: DataFrame) -> DataFrame:
    """Landing sites with their position; rows whose coordinates don't read as ``longitude, latitude`` are left out."""
    parts = F.split("coordinates", ",")
    degrees = lambda k: F.trim(F.get(parts, F.lit(k))).try_cast("double")
    sites = sheet.where(F.size(parts) == 2).select("iata_code", "municipality", region_code("iso_region").alias("region"), degrees(0).alias("longitude"), degrees(1).alias("latitude"))
    return sites.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))


def nearest_ports(sites: DataFrame, cities: DataFrame, ports: DataFrame) -> DataFrame:
    """Per (city, state) with a landing site: the nearest port that has one, and the distance in km."""
    city_sites = sites.select(F.col("municipality").alias("city"), F.col("region").alias("state"), "latitude", "longitude")
    city_sites = city_sites.join(cities.select("city", "state").distinct(), ["city", "state"], "left_semi")
    port_sites = sites.withColumnRenamed("iata_code", "port").join(ports.select("port").distinct(), "port", "left_semi")
    return nearest_places(city_sites, port_sites, ["city", "state"], "port")


def misspelt_matches(sheet: DataFrame, cities: DataFrame) -> DataFrame:
    """Unmatched (region, municipality) pairs with every city of the state that is one or two edits away."""
    cities = cities.select(F.col("state").alias("region"), "city").distinct()
    sites = sheet.select(region_code("iso_region").alias("region"), "municipality", "iata_code").where("region IS NOT NULL AND municipality IS NOT NULL")
    unmatched = sites.groupBy("region", "municipality").agg(F.count("*").alias("n_sites"), F.count_distinct("iata_code").alias("n_port_codes"))
    unmatched = unmatched.join(cities.withColumnRenamed("city", "municipality"), ["region", "municipality"], "left_anti")
    close = close_spellings(unmatched, cities, "region", "municipality", "city")
    return close.join(unmatched, ["region", "municipality"]).select("region", "municipality", "city", "edits", "n_sites", "n_port_codes")


# ---------------------------------------------------------------- jobs


def nearest_port_of_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's nearest port of entry by great-circle distance."""
    ports = inputs.travellers(spark, folder).select("port").where("port IS NOT NULL")
    return nearest_ports(located_sites(read_airport_sheet(spark, folder)), inputs.cities(spark, folder), ports)


def misspelt_city_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities without a city of that name that are slight misspellings of one."""
    return misspelt_matches(read_airport_sheet(spark, folder), inputs.cities(spark, folder))


# ---------------------------------------------------------------- results stated in SQL

NEAREST_PORT_OF_ENTRY_SQL = with_ctes(TRAVELLERS_CTE, CITIES_CTE) + """
, s AS (
    SELECT iata_code, municipality,
           CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS region,
           radians(TRY_CAST(trim(string_split(coordinates, ',')[1]) AS DOUBLE)) AS lon,
           radians(TRY_CAST(trim(string_split(coordinates, ',')[2]) AS DOUBLE)) AS lat
    FROM airport_codes WHERE len(string_split(coordinates, ',')) = 2
), q AS (
    SELECT DISTINCT c.city, c.state, s.lon, s.lat FROM s JOIN c ON c.city = s.municipality AND c.state = s.region
    WHERE s.lon IS NOT NULL AND s.lat IS NOT NULL
), e AS (
    SELECT DISTINCT s.iata_code AS port, s.lon, s.lat FROM s WHERE s.iata_code IN (SELECT port FROM t)
    AND s.lon IS NOT NULL AND s.lat IS NOT NULL
), d AS (
    SELECT q.city, q.state, e.port, 2 * 6371 * asin(sqrt(least(1, pow(sin((e.lat - q.lat) / 2), 2)
           + cos(q.lat) * cos(e.lat) * pow(sin((e.lon - q.lon) / 2), 2)))) AS km
    FROM q CROSS JOIN e
), z AS (SELECT city, state, port, CASE WHEN km < 0.001 THEN 0 ELSE km END AS km FROM d)
SELECT city, state, port, km AS distance_km FROM z
QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY km, port) = 1
"""
