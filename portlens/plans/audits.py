"""Input audits: what each delivery and each cleaning rule does to the data.

These jobs read the delivered tables directly and explain the cleaning: which
rows each rule rejects, which deliveries repeat records or carry late rows,
and which sheet rows are incomplete or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import delivery_month, delivery_year, region_code, sas_date, token_count
from portlens.operators.cleaning import (
    conform,
    has_invalid_origin,
    has_valid_origin,
    incomplete_airports,
    incomplete_rows,
    is_business,
    kept_traveller,
)
from portlens.operators.quality import require_schema, schema_check
from portlens.plans.sql import DENY_LIST_SQL
from portlens.schemas import ARRIVAL_INPUT_TYPES, CITY_SHEET_COLUMNS
from portlens.sources.arrivals import monthly_ingest as ingest_year
from portlens.sources.tables import read_airport_sheet, read_arrivals, read_city_sheet

DEFAULT_YEAR = 2016


# ---------------------------------------------------------------- pure plans


def audit_deliveries(arrivals: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct records, copies, late rows and business rows.

    Rows are first counted per (file, record), combined map-side, then per
    file: two aggregations instead of a distinct count, so a file's records
    are spread over many tasks however large the file.
    """
    file_year = delivery_year("source_file")
    file_month = delivery_month("source_file")
    late = ~((F.col("i94yr") == file_year) & (F.col("i94mon") == file_month))
    per_record = arrivals.groupBy("source_file", "cicid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(late, F.lit(True))).alias("late"),
        F.count_if(is_business()).alias("business"),
    )
    return (
        per_record.groupBy("source_file")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("cicid").cast("bigint").alias("n_records"),
            F.sum("late").cast("bigint").alias("n_late"),
            F.sum("business").cast("bigint").alias("n_business"),
        )
        .select(
            "source_file",
            file_year.alias("file_year"),
            file_month.alias("file_month"),
            "n_rows",
            "n_records",
            (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
            "n_late",
            "n_business",
        )
    )


def intake_funnel(arrivals: DataFrame) -> DataFrame:
    """Per port: arrivals, business arrivals, and how many each cleaning rule removes."""
    business = is_business()
    null_origin = business & F.col("i94cit").isNull()
    invalid_origin = business & F.coalesce(has_invalid_origin(), F.lit(False))
    null_age = business & has_valid_origin() & F.col("i94bir").isNull()
    return (
        arrivals.groupBy(F.col("i94port").alias("port"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_arrivals"),
            F.count_if(business).cast("bigint").alias("n_business"),
            F.count_if(null_origin).cast("bigint").alias("n_null_origin"),
            F.count_if(invalid_origin).cast("bigint").alias("n_invalid_origin"),
            F.count_if(null_age).cast("bigint").alias("n_null_age"),
            F.count_if(kept_traveller()).cast("bigint").alias("n_kept"),
        )
        .withColumn("invalid_share", F.try_divide(F.col("n_invalid_origin").cast("double"), F.col("n_business")))
    )


def rule_hit_rates(arrivals: DataFrame) -> DataFrame:
    """Share of rows each cleaning rule matches, one row per rule, in one pass."""
    business = is_business()
    counts = arrivals.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(business).alias("business"),
        F.count_if(business & F.coalesce(has_invalid_origin(), F.lit(False))).alias("invalid_origin"),
        F.count_if(business & F.col("i94cit").isNull()).alias("null_origin"),
        F.count_if(business & F.col("i94bir").isNull()).alias("null_age"),
        F.count_if(kept_traveller()).alias("kept"),
    )
    rules = [("business", "all"), ("invalid_origin", "business"), ("null_origin", "business"),
             ("null_age", "business"), ("kept", "business")]
    cells = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(base).cast("bigint").alias("n_base"),
            F.col(rule).cast("bigint").alias("n_hit"),
            F.try_divide(F.col(rule).cast("double"), F.col(base)).alias("rate"),
        )
        for rule, base in rules
    ]
    return counts.select(F.inline(F.array(*cells)))


def rejected_origin_rows(arrivals: DataFrame) -> DataFrame:
    """Business arrivals rejected for an origin on the deny list, whatever their age."""
    return arrivals.where(is_business() & has_invalid_origin()).select(
        "source_file", "cicid", "i94yr", "i94mon", "i94port", "i94cit", "i94bir", "gender"
    )


def missing_age_rows(arrivals: DataFrame) -> DataFrame:
    """Business arrivals with a valid origin dropped only because age is missing."""
    return arrivals.where(is_business() & has_valid_origin() & F.col("i94bir").isNull()).select(
        "source_file", "cicid", "i94yr", "i94mon", "i94port", "i94cit", "gender"
    )


def repeated_records(arrivals: DataFrame) -> DataFrame:
    """(source_file, cicid) pairs delivered on more than one row, with their number of copies."""
    return (
        arrivals.groupBy("source_file", "cicid")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def distinct_records(arrivals: DataFrame) -> DataFrame:
    """Each (source_file, cicid) record once, with all its columns, in the input's column order.

    Copies of a record are exact, so keeping any one is exact; the smallest
    copy is kept, which makes the choice deterministic even if they were not.
    The shuffle is on the record key, which no single value dominates, and
    copies meeting in one task are combined before it.
    """
    key = ["source_file", "cicid"]
    rest = [c for c in arrivals.columns if c not in key]
    first = arrivals.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_r"))
    return first.select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in arrivals.columns])


def repeated_city_rows_of(sheet: DataFrame) -> DataFrame:
    """(city, state code, race) rows listed more than once in the city sheet."""
    return (
        sheet.groupBy("city", F.col("state_code").alias("state"), "race")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def region_tokens(sheet: DataFrame) -> DataFrame:
    """Per distinct iso_region: its region code, number of tokens and rows."""
    return sheet.groupBy("iso_region").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "iso_region",
        region_code("iso_region").alias("region"),
        token_count("iso_region").alias("n_parts"),
        "n_rows",
    )


def incomplete_city_rows_of(sheet: DataFrame) -> DataFrame:
    """City sheet rows the dimension build drops for a NULL in one of its nine columns."""
    picked = conform(sheet, CITY_SHEET_COLUMNS)
    return incomplete_rows(picked, list(CITY_SHEET_COLUMNS.values()))


def late_row_lags(arrivals: DataFrame) -> DataFrame:
    """Late rows per delivery by whole weeks between arrival and addition to the file.

    A row is late when its arrival (year, month) is not the month its file is
    named for; the lag is counted from the arrival day to ``dtadfile``
    (yyyymmdd), NULL when that date is missing or unreadable.
    """
    late = ~((F.col("i94yr") == delivery_year("source_file")) & (F.col("i94mon") == delivery_month("source_file")))
    added = F.try_to_date(F.col("dtadfile"), "yyyyMMdd")
    lag_days = F.datediff(added, sas_date("arrdate"))
    return (
        arrivals.where(F.coalesce(late, F.lit(True)))
        .groupBy("source_file", F.floor(lag_days / 7).cast("int").alias("lag_weeks"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


# ---------------------------------------------------------------- jobs


def monthly_ingest(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year of monthly arrival files as one table, all twelve months required."""
    return ingest_year(read_arrivals(spark, folder), year)


def arrival_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that raw arrivals have the columns and types the traveller build reads.

    Fails (after building the report) when any column is missing or mistyped.
    """
    arrivals = read_arrivals(spark, folder)
    require_schema(spark, arrivals, ARRIVAL_INPUT_TYPES)
    return schema_check(spark, arrivals, ARRIVAL_INPUT_TYPES)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly delivery: rows, distinct records, re-delivered copies, late rows, business rows."""
    return audit_deliveries(read_arrivals(spark, folder))


def port_intake_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per port: arrivals, business arrivals and the rows each cleaning rule removes."""
    return intake_funnel(read_arrivals(spark, folder))


def cleaning_rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows each traveller cleaning rule matches."""
    return rule_hit_rates(read_arrivals(spark, folder))


def rejected_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of business arrivals removed for an invalid origin code."""
    return rejected_origin_rows(read_arrivals(spark, folder))


def arrivals_missing_age(spark: SparkSession, folder: str) -> DataFrame:
    """Business arrivals with a valid origin dropped only for a missing age."""
    return missing_age_rows(read_arrivals(spark, folder))


def exact_duplicate_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Admission records delivered more than once."""
    return repeated_records(read_arrivals(spark, folder))


def distinct_arrival_records(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals with re-delivered copies removed, all columns kept."""
    return distinct_records(read_arrivals(spark, folder))


def repeated_city_rows(spark: SparkSession, folder: str) -> DataFrame:
    """City sheet rows repeated exactly."""
    return repeated_city_rows_of(read_city_sheet(spark, folder))


def airport_region_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How every distinct iso_region splits into a region code."""
    return region_tokens(read_airport_sheet(spark, folder))


def incomplete_city_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of city rows the dimension build drops."""
    return incomplete_city_rows_of(read_city_sheet(spark, folder))


def incomplete_airport_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of airport rows the bridge build drops, with the reason."""
    return incomplete_airports(read_airport_sheet(spark, folder))


def late_rows_by_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows per delivery by weeks between arrival and addition to the file."""
    return late_row_lags(read_arrivals(spark, folder))


# ---------------------------------------------------------------- results stated in SQL

_MONTHS_SQL = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

DELIVERY_AUDIT_SQL = f"""
WITH f AS (
    SELECT *, 2000 + CAST(substr(source_file, 8, 2) AS INTEGER) AS file_year,
           CAST(list_position({_MONTHS_SQL}, substr(source_file, 5, 3)) AS INTEGER) AS file_month
    FROM arrivals
)
SELECT source_file, CAST(any_value(file_year) AS INTEGER) AS file_year,
       CAST(any_value(file_month) AS INTEGER) AS file_month,
       count(*) AS n_rows, count(DISTINCT cicid) AS n_records,
       count(*) - count(DISTINCT cicid) AS n_copies,
       count(*) FILTER (WHERE i94yr IS DISTINCT FROM file_year OR i94mon IS DISTINCT FROM file_month) AS n_late,
       count(*) FILTER (WHERE i94visa = 1) AS n_business
FROM f GROUP BY source_file
"""

PORT_INTAKE_FUNNEL_SQL = f"""
SELECT i94port AS port, count(*) AS n_arrivals,
       count(*) FILTER (WHERE i94visa = 1) AS n_business,
       count(*) FILTER (WHERE i94visa = 1 AND i94cit IS NULL) AS n_null_origin,
       count(*) FILTER (WHERE i94visa = 1 AND i94cit IN ({DENY_LIST_SQL})) AS n_invalid_origin,
       count(*) FILTER (WHERE i94visa = 1 AND i94cit IS NOT NULL AND i94cit NOT IN ({DENY_LIST_SQL})
                        AND i94bir IS NULL) AS n_null_age,
       count(*) FILTER (WHERE i94visa = 1 AND i94cit IS NOT NULL AND i94cit NOT IN ({DENY_LIST_SQL})
                        AND i94bir IS NOT NULL) AS n_kept,
       CASE WHEN count(*) FILTER (WHERE i94visa = 1) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE i94visa = 1 AND i94cit IN ({DENY_LIST_SQL})) AS DOUBLE)
                 / count(*) FILTER (WHERE i94visa = 1) END AS invalid_share
FROM arrivals GROUP BY i94port
"""

CLEANING_RULE_HIT_RATES_SQL = f"""
WITH s AS (
    SELECT count(*) AS n_all,
           count(*) FILTER (WHERE i94visa = 1) AS n_business,
           count(*) FILTER (WHERE i94visa = 1 AND i94cit IN ({DENY_LIST_SQL})) AS n_invalid,
           count(*) FILTER (WHERE i94visa = 1 AND i94cit IS NULL) AS n_null_origin,
           count(*) FILTER (WHERE i94visa = 1 AND i94bir IS NULL) AS n_null_age,
           count(*) FILTER (WHERE i94visa = 1 AND i94cit IS NOT NULL AND i94cit NOT IN ({DENY_LIST_SQL})
                            AND i94bir IS NOT NULL) AS n_kept
    FROM arrivals
)
SELECT 'business' AS rule, n_all AS n_base, n_business AS n_hit,
       CASE WHEN n_all = 0 THEN NULL ELSE CAST(n_business AS DOUBLE) / n_all END AS rate FROM s
UNION ALL SELECT 'invalid_origin', n_business, n_invalid,
       CASE WHEN n_business = 0 THEN NULL ELSE CAST(n_invalid AS DOUBLE) / n_business END FROM s
UNION ALL SELECT 'null_origin', n_business, n_null_origin,
       CASE WHEN n_business = 0 THEN NULL ELSE CAST(n_null_origin AS DOUBLE) / n_business END FROM s
UNION ALL SELECT 'null_age', n_business, n_null_age,
       CASE WHEN n_business = 0 THEN NULL ELSE CAST(n_null_age AS DOUBLE) / n_business END FROM s
UNION ALL SELECT 'kept', n_business, n_kept,
       CASE WHEN n_business = 0 THEN NULL ELSE CAST(n_kept AS DOUBLE) / n_business END FROM s
"""

REJECTED_ORIGINS_SQL = f"""
SELECT source_file, cicid, i94yr, i94mon, i94port, i94cit, i94bir, gender
FROM arrivals WHERE i94visa = 1 AND i94cit IN ({DENY_LIST_SQL})
"""

ARRIVALS_MISSING_AGE_SQL = f"""
SELECT source_file, cicid, i94yr, i94mon, i94port, i94cit, gender
FROM arrivals
WHERE i94visa = 1 AND i94cit IS NOT NULL AND i94cit NOT IN ({DENY_LIST_SQL}) AND i94bir IS NULL
"""

EXACT_DUPLICATE_ARRIVALS_SQL = """
SELECT source_file, cicid, count(*) AS copies FROM arrivals
GROUP BY source_file, cicid HAVING count(*) > 1
"""

DISTINCT_ARRIVAL_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, cicid) AS rn FROM arrivals
) WHERE rn = 1
"""

REPEATED_CITY_ROWS_SQL = """
SELECT city, state_code AS state, race, count(*) AS copies FROM city_demographics
GROUP BY city, state_code, race HAVING count(*) > 1
"""

AIRPORT_REGION_TOKENS_SQL = """
SELECT iso_region,
       CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS region,
       CAST(len(string_split(iso_region, '-')) AS INTEGER) AS n_parts,
       count(*) AS n_rows
FROM airport_codes GROUP BY iso_region
"""

INCOMPLETE_CITY_ROWS_SQL = """
SELECT city, state_code AS state, median_age, male_population, female_population, total_population,
       foreign_born, race, "count"
FROM city_demographics
WHERE city IS NULL OR state_code IS NULL OR median_age IS NULL OR male_population IS NULL
   OR female_population IS NULL OR total_population IS NULL OR foreign_born IS NULL
   OR race IS NULL OR "count" IS NULL
"""

INCOMPLETE_AIRPORT_ROWS_SQL = """
WITH r AS (
    SELECT ident, iata_code, iso_region, municipality,
           CASE WHEN len(string_split(iso_region, '-')) >= 2 THEN string_split(iso_region, '-')[2] END AS region
    FROM airport_codes
)
SELECT ident, iata_code, iso_region, municipality,
       CASE WHEN iata_code IS NULL THEN 'no_iata_code'
            WHEN region IS NULL THEN 'no_region'
            ELSE 'no_municipality' END AS reason
FROM r WHERE iata_code IS NULL OR region IS NULL OR municipality IS NULL
"""

MONTHLY_INGEST_SQL = """
SELECT cicid, i94yr, i94mon, i94port, i94cit, i94res, i94bir, i94visa, gender, source_file
FROM arrivals
WHERE source_file IN ('i94_jan16_sub.sas7bdat', 'i94_feb16_sub.sas7bdat', 'i94_mar16_sub.sas7bdat',
                      'i94_apr16_sub.sas7bdat', 'i94_may16_sub.sas7bdat', 'i94_jun16_sub.sas7bdat',
                      'i94_jul16_sub.sas7bdat', 'i94_aug16_sub.sas7bdat', 'i94_sep16_sub.sas7bdat',
                      'i94_oct16_sub.sas7bdat', 'i94_nov16_sub.sas7bdat', 'i94_dec16_sub.sas7bdat')
"""

ARRIVAL_SCHEMA_CHECK_SQL = """
WITH expected(column_name, expected_type) AS (
    VALUES ('cicid', 'double'), ('i94yr', 'double'), ('i94mon', 'double'), ('i94cit', 'double'),
           ('i94bir', 'double'), ('i94visa', 'double'), ('i94port', 'string'), ('gender', 'string'),
           ('source_file', 'string')
), found AS (
    SELECT column_name,
           CASE lower(column_type) WHEN 'varchar' THEN 'string' ELSE lower(column_type) END AS found_type
    FROM (DESCRIBE arrivals)
)
SELECT e.column_name, e.expected_type, f.found_type, coalesce(f.found_type = e.expected_type, false) AS ok
FROM expected e LEFT JOIN found f ON e.column_name = f.column_name
"""

LATE_ROWS_BY_DELIVERY_LAG_SQL = f"""
WITH f AS (
    SELECT *, 2000 + CAST(substr(source_file, 8, 2) AS INTEGER) AS file_year,
           list_position({_MONTHS_SQL}, substr(source_file, 5, 3)) AS file_month
    FROM arrivals
)
SELECT source_file,
       CAST(floor(date_diff('day', DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER),
                            CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)) / 7) AS INTEGER) AS lag_weeks,
       count(*) AS n_rows
FROM f
WHERE i94yr IS DISTINCT FROM file_year OR i94mon IS DISTINCT FROM file_month
GROUP BY ALL
"""
