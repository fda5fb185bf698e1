"""Reports over cleaned travellers, cities and airports.

Rankings, breakdowns and the checks of the airport bridge. Every report is an
aggregation first, so shares and rankings are computed over small aggregated
rows, never over raw travellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portlens.functions.columns import month_token, normalised_text, to_int
from portlens.operators.cleaning import is_business, kept_traveller
from portlens.operators.stats import top_k, top_k_per_group
from portlens.plans import inputs
from portlens.plans.lake_jobs import yearly_travellers
from portlens.plans.movements import unique_records
from portlens.plans.profiles import count_origins
from portlens.plans.sql import (
    AIRPORTS_CTE,
    CITIES_CTE,
    DENY_LIST_SQL,
    TRAVELLERS_CTE,
    YEAR_2016_TRAVELLERS_CTE,
    with_ctes,
)
from portlens.sources.tables import read_airport_sheet, read_arrivals

# ---------------------------------------------------------------- pure plans


def port_volumes(travellers: DataFrame) -> DataFrame:
    """Travellers per non-NULL port."""
    return (
        travellers.where(F.col("port").isNotNull())
        .groupBy("port")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_immigrants"))
    )


def rank_busiest_ports(travellers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ports with most travellers; ties by port code ascending."""
    return top_k(port_volumes(travellers), k, [F.desc("total_immigrants"), F.asc("port")])


def rank_origins(travellers: DataFrame, k: int = 5) -> DataFrame:
    """Each port's ``k`` most frequent origins with their share of the port's travellers."""
    counts = count_origins(travellers).where(F.col("port").isNotNull())
    port_total = F.sum("count").over(Window.partitionBy("port"))
    with_share = counts.withColumn("share", F.col("count") / port_total)
    ranked = top_k_per_group(with_share, ["port"], k, [F.desc("count"), F.asc("origin")])
    return ranked.select("port", "rank", "origin", F.col("count").cast("bigint").alias("count"), "share")


def count_ages(travellers: DataFrame) -> DataFrame:
    """Travellers per (port, age); a NULL port is its own group."""
    return travellers.groupBy("port", "age").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def rank_age_groups(travellers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest (port, age) groups; ties by port (NULL first), then age."""
    return top_k(count_ages(travellers), k, [F.desc("count"), F.asc_nulls_first("port"), F.asc("age")])


def gender_shares(travellers: DataFrame) -> DataFrame:
    """Travellers per gender (NULL its own group) and their share of all travellers."""
    counts = travellers.groupBy("gender").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def port_gender_shares(travellers: DataFrame) -> DataFrame:
    """Travellers per (port, gender) among non-NULL ports, with the share of the port."""
    counts = (
        travellers.where(F.col("port").isNotNull())
        .groupBy("port", "gender")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("port")))


def monthly_volumes(travellers: DataFrame) -> DataFrame:
    """Travellers per arrival (year, month), labelled with the delivery month token."""
    counts = travellers.groupBy("year", "month").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.select(month_token("year", "month").alias("month_token"), "year", "month", "count")


def first_row_per_id(travellers: DataFrame) -> DataFrame:
    """One row per cicid: the smallest by (year, month, port, origin, age, gender), NULLs first.

    ``min`` of a struct compares field by field with NULL before any value and
    text in byte order; it is combined map-side, so an id on many rows costs no
    more than one on a single row.
    """
    rest = ["year", "month", "port", "origin", "age", "gender"]
    smallest = travellers.groupBy("cicid").agg(F.min(F.struct(*rest)).alias("_r"))
    return smallest.select("cicid", *[F.col(f"_r.{c}").alias(c) for c in rest])


def unmatched_ports(travellers: DataFrame, airports: DataFrame) -> DataFrame:
    """Ports receiving travellers that no airport code matches, with their travellers."""
    codes = airports.select(F.col("iata_code").alias("port"))
    return port_volumes(travellers).join(codes, "port", "left_anti")


def unmatched_cities(cities: DataFrame, airports: DataFrame) -> DataFrame:
    """(city, state) pairs that no airport row matches by region and municipality."""
    per_city = cities.groupBy("city", "state").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    a = airports.select(F.col("region").alias("state"), F.col("municipality").alias("city"))
    return per_city.join(a, ["city", "state"], "left_anti")


def shared_city_names(cities: DataFrame) -> DataFrame:
    """City names that occur in more than one state."""
    return (
        cities.groupBy("city")
        .agg(
            F.count_distinct("state").cast("bigint").alias("n_states"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_states") > 1)
    )


def repeated_codes(airports: DataFrame) -> DataFrame:
    """Airport codes on more than one bridge row, with their distinct places."""
    return (
        airports.groupBy("iata_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("region", "municipality").cast("bigint").alias("n_places"),
        )
        .where(F.col("n_rows") > 1)
    )


def near_misses(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Airport rows that match no city exactly but do after trimming and lower-casing names.

    ``n_cities`` counts the distinct (city, state) reached that way; states still
    compare exactly.
    """
    a = airports.select("iata_code", "region", "municipality").distinct().alias("a")
    c = cities.select("city", "state").distinct().alias("c")
    exact = (F.col("c.state") == F.col("a.region")) & (F.col("c.city") == F.col("a.municipality"))
    missed = a.join(c, exact, "left_anti").alias("m")
    loose = (F.col("k.state") == F.col("m.region")) & (
        normalised_text(F.col("k.city")) == normalised_text(F.col("m.municipality"))
    )
    matched = missed.join(c.alias("k"), loose, "inner")
    return matched.groupBy("m.iata_code", "m.region", "m.municipality").agg(
        F.count_distinct(F.col("k.city"), F.col("k.state")).cast("bigint").alias("n_cities")
    )


def residence_mismatch(arrivals: DataFrame) -> DataFrame:
    """Per (port, origin) of cleaned travellers: how many reside in another country than their origin."""
    kept = arrivals.where(kept_traveller() & F.col("i94port").isNotNull())
    elsewhere = F.col("i94res").isNotNull() & (F.col("i94res") != F.col("i94cit"))
    return (
        kept.groupBy(F.col("i94port").alias("port"), to_int("i94cit").alias("origin"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_travellers"),
            F.count_if(elsewhere).cast("bigint").alias("n_resident_elsewhere"),
        )
        .withColumn("share", F.col("n_resident_elsewhere") / F.col("n_travellers"))
    )


def ports_by_airport_type(travellers: DataFrame, airport_sheet: DataFrame) -> DataFrame:
    """Per airport type: ports of entry served by a site of that type, and their business travellers."""
    volumes = port_volumes(travellers)
    typed = airport_sheet.where(F.col("iata_code").isNotNull()).select(
        "type", F.col("iata_code").alias("port")
    ).distinct()
    return typed.join(volumes, "port", "inner").groupBy("type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ports"),
        F.sum("total_immigrants").cast("bigint").alias("n_travellers"),
    )


# Travel mode codes of the admission records and their names.
TRAVEL_MODES = {1: "air", 2: "sea", 3: "land", 9: "not reported"}


def records_by_mode(arrivals: DataFrame) -> DataFrame:
    """Admission records (copies removed) per port and travel mode, with the business ones."""
    records = unique_records(arrivals, ["i94port", "i94mode", "i94visa"])
    mode = to_int("i94mode")
    name = F.lit(None).cast("string")
    for code, label in TRAVEL_MODES.items():
        name = F.when(F.col("mode") == code, F.lit(label)).otherwise(name)
    return (
        records.groupBy(F.col("i94port").alias("port"), mode.alias("mode"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_records"),
            F.count_if(is_business()).cast("bigint").alias("n_business"),
        )
        .select("port", "mode", name.alias("mode_name"), "n_records", "n_business")
    )


def visa_type_shares(arrivals: DataFrame) -> DataFrame:
    """Business arrival rows per port and visa type, with the share of the port's business rows."""
    counts = (
        arrivals.where(is_business() & F.col("i94port").isNotNull())
        .groupBy(F.col("i94port").alias("port"), "visatype")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("port")))


# ---------------------------------------------------------------- jobs


def busiest_ports(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty ports of entry receiving the most business travellers."""
    return rank_busiest_ports(inputs.travellers(spark, folder))


def top_origins_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent origins at each port, with their share."""
    return rank_origins(inputs.travellers(spark, folder))


def port_age_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Business travellers per port and age."""
    return count_ages(inputs.travellers(spark, folder))


def top_port_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest (port, age) groups of business travellers."""
    return rank_age_groups(inputs.travellers(spark, folder))


def gender_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Business travellers per reported gender, NULL kept as its own group."""
    return gender_shares(inputs.travellers(spark, folder))


def port_gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gender mix of business travellers at each port."""
    return port_gender_shares(inputs.travellers(spark, folder))


def month_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Business travellers per arrival month, labelled like delivery files (apr16)."""
    return monthly_volumes(inputs.travellers(spark, folder))


def distinct_travellers_by_cicid(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """One traveller row per cicid of the year's build, chosen deterministically."""
    return first_row_per_id(yearly_travellers(read_arrivals(spark, folder), year))


def ports_without_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Ports receiving business travellers that no airport row matches."""
    return unmatched_ports(inputs.travellers(spark, folder), inputs.airports(spark, folder))


def cities_without_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Cities that no airport row matches by state and municipality."""
    return unmatched_cities(inputs.cities(spark, folder), inputs.airports(spark, folder))


def city_names_in_several_states(spark: SparkSession, folder: str) -> DataFrame:
    """City names found in more than one state."""
    return shared_city_names(inputs.cities(spark, folder))


def repeated_iata_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes listed on more than one bridge row."""
    return repeated_codes(inputs.airports(spark, folder))


def near_miss_city_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Airport rows the exact bridge join loses to spacing or case."""
    return near_misses(inputs.airports(spark, folder), inputs.cities(spark, folder))


def origin_residence_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Business travellers per port and origin whose residence differs from their origin."""
    return residence_mismatch(read_arrivals(spark, folder))


def arrivals_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Admission records per port and travel mode (air, sea, land), copies removed."""
    return records_by_mode(read_arrivals(spark, folder))


def visa_type_mix_per_port(spark: SparkSession, folder: str) -> DataFrame:
    """Business arrivals per port and visa type, with each type's share of the port."""
    return visa_type_shares(read_arrivals(spark, folder))


def airport_type_of_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Ports of entry and their business travellers per type of the airport serving them."""
    return ports_by_airport_type(inputs.travellers(spark, folder), read_airport_sheet(spark, folder))


# ---------------------------------------------------------------- results stated in SQL

BUSIEST_PORTS_SQL = with_ctes(TRAVELLERS_CTE) + """
, v AS (SELECT port, count(*) AS total_immigrants FROM t WHERE port IS NOT NULL GROUP BY port)
SELECT CAST(row_number() OVER (ORDER BY total_immigrants DESC, port ASC) AS INTEGER) AS rank,
       port, total_immigrants
FROM v ORDER BY total_immigrants DESC, port ASC LIMIT 20
"""

TOP_ORIGINS_PER_PORT_SQL = with_ctes(TRAVELLERS_CTE) + """
, oc AS (SELECT port, origin, count(*) AS "count" FROM t WHERE port IS NOT NULL GROUP BY port, origin)
, rk AS (
    SELECT port, CAST(row_number() OVER (PARTITION BY port ORDER BY "count" DESC, origin ASC) AS INTEGER) AS rank,
           origin, "count", CAST("count" AS DOUBLE) / sum("count") OVER (PARTITION BY port) AS share
    FROM oc
)
SELECT port, rank, origin, "count", share FROM rk WHERE rank <= 5
"""

PORT_AGE_COUNTS_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT port, age, count(*) AS "count" FROM t GROUP BY port, age
"""

TOP_PORT_AGE_GROUPS_SQL = with_ctes(TRAVELLERS_CTE) + """
, g AS (SELECT port, age, count(*) AS "count" FROM t GROUP BY port, age)
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, port ASC NULLS FIRST, age ASC) AS INTEGER) AS rank,
       port, age, "count"
FROM g ORDER BY "count" DESC, port ASC NULLS FIRST, age ASC LIMIT 20
"""

GENDER_BREAKDOWN_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT gender, count(*) AS "count", CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM t GROUP BY gender
"""

PORT_GENDER_COUNTS_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT port, gender, count(*) AS "count",
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY port) AS share
FROM t WHERE port IS NOT NULL GROUP BY port, gender
"""

MONTH_TOKEN_COUNTS_SQL = with_ctes(TRAVELLERS_CTE) + """
SELECT (['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'])[month]
           || lpad(CAST(year % 100 AS VARCHAR), 2, '0') AS month_token,
       year, month, count(*) AS "count"
FROM t GROUP BY year, month
"""

DISTINCT_TRAVELLERS_BY_CICID_SQL = with_ctes(YEAR_2016_TRAVELLERS_CTE) + """
SELECT cicid, year, month, port, origin, age, gender FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cicid
        ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST, port ASC NULLS FIRST,
                 origin ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST) AS rn
    FROM t
) WHERE rn = 1
"""

PORTS_WITHOUT_AIRPORT_SQL = with_ctes(TRAVELLERS_CTE, AIRPORTS_CTE) + """
SELECT port, count(*) AS total_immigrants FROM t
WHERE port IS NOT NULL AND port NOT IN (SELECT iata_code FROM a)
GROUP BY port
"""

CITIES_WITHOUT_AIRPORT_SQL = with_ctes(CITIES_CTE, AIRPORTS_CTE) + """
SELECT city, state, count(*) AS n_rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.region = c.state AND a.municipality = c.city)
GROUP BY city, state
"""

CITY_NAMES_IN_SEVERAL_STATES_SQL = with_ctes(CITIES_CTE) + """
SELECT city, count(DISTINCT state) AS n_states, count(*) AS n_rows FROM c
GROUP BY city HAVING count(DISTINCT state) > 1
"""

REPEATED_IATA_CODES_SQL = with_ctes(AIRPORTS_CTE) + """
SELECT iata_code, count(*) AS n_rows, count(DISTINCT (region, municipality)) AS n_places FROM a
GROUP BY iata_code HAVING count(*) > 1
"""

NEAR_MISS_CITY_MATCHES_SQL = with_ctes(CITIES_CTE, AIRPORTS_CTE) + r"""
, ad AS (SELECT DISTINCT iata_code, region, municipality FROM a)
, cd AS (SELECT DISTINCT city, state FROM c)
, miss AS (
    SELECT * FROM ad
    WHERE NOT EXISTS (SELECT 1 FROM cd WHERE cd.state = ad.region AND cd.city = ad.municipality)
)
SELECT miss.iata_code, miss.region, miss.municipality, count(DISTINCT (cd.city, cd.state)) AS n_cities
FROM miss JOIN cd
  ON cd.state = miss.region
 AND lower(regexp_replace(cd.city, '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(miss.municipality, '^\s+|\s+$', '', 'g'))
GROUP BY miss.iata_code, miss.region, miss.municipality
"""

ORIGIN_RESIDENCE_MISMATCH_SQL = f"""
SELECT i94port AS port, CAST(trunc(i94cit) AS INTEGER) AS origin, count(*) AS n_travellers,
       count(*) FILTER (WHERE i94res IS NOT NULL AND i94res <> i94cit) AS n_resident_elsewhere,
       CAST(count(*) FILTER (WHERE i94res IS NOT NULL AND i94res <> i94cit) AS DOUBLE) / count(*) AS share
FROM arrivals
WHERE i94visa = 1 AND i94cit IS NOT NULL AND i94cit NOT IN ({DENY_LIST_SQL}) AND i94bir IS NOT NULL
  AND i94port IS NOT NULL
GROUP BY ALL
"""

AIRPORT_TYPE_OF_PORTS_SQL = with_ctes(TRAVELLERS_CTE) + """
, v AS (SELECT port, count(*) AS n FROM t WHERE port IS NOT NULL GROUP BY port)
, ty AS (SELECT DISTINCT type, iata_code AS port FROM airport_codes WHERE iata_code IS NOT NULL)
SELECT type, count(*) AS n_ports, CAST(sum(n) AS BIGINT) AS n_travellers
FROM ty JOIN v USING (port) GROUP BY type
"""

ARRIVALS_BY_MODE_SQL = """
WITH r AS (
    SELECT DISTINCT ON (source_file, cicid) source_file, cicid, i94port, i94mode, i94visa FROM arrivals
)
SELECT i94port AS port, CAST(trunc(i94mode) AS INTEGER) AS mode,
       CASE CAST(trunc(i94mode) AS INTEGER) WHEN 1 THEN 'air' WHEN 2 THEN 'sea' WHEN 3 THEN 'land'
            WHEN 9 THEN 'not reported' END AS mode_name,
       count(*) AS n_records, count(*) FILTER (WHERE i94visa = 1) AS n_business
FROM r GROUP BY ALL
"""

VISA_TYPE_MIX_PER_PORT_SQL = """
SELECT i94port AS port, visatype, count(*) AS "count",
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY i94port) AS share
FROM arrivals WHERE i94visa = 1 AND i94port IS NOT NULL
GROUP BY i94port, visatype
"""
