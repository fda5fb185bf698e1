"""Edge semantics of the cleaning and linking rules, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from portlens.operators.cleaning import (
    clean_airports,
    clean_cities,
    has_invalid_origin,
    has_valid_origin,
    incomplete_airports,
    is_business,
)
from portlens.plans.analysis import link_profiles
from portlens.plans.profiles import profile_cities, profile_ports

RAW = StructType([
    StructField("cicid", DoubleType()),
    StructField("i94yr", DoubleType()),
    StructField("i94mon", DoubleType()),
    StructField("i94port", StringType()),
    StructField("i94cit", DoubleType()),
    StructField("i94bir", DoubleType()),
    StructField("i94visa", DoubleType()),
    StructField("gender", StringType()),
])


def test_null_origin_is_neither_valid_nor_invalid(spark):
    rows = [(1.0, 2016.0, 1.0, "AAA", c, 30.0, 1.0, "M") for c in (101.0, 999.0, None, 0.0, 54.0)]
    df = spark.createDataFrame(rows, RAW).where(is_business())
    valid = df.where(has_valid_origin()).count()
    invalid = df.where(has_invalid_origin()).count()
    nulls = df.where(F.col("i94cit").isNull()).count()
    assert (valid, invalid, nulls) == (1, 3, 1)
    assert valid + invalid + nulls == df.count()


def test_repeated_airport_row_doubles_analysis_rows(spark):
    travellers = spark.createDataFrame(
        [(1, 2016, 1, "AAA", 101, 30, "M"), (2, 2016, 1, "AAA", 102, 40, "F")],
        "cicid long, year int, month int, port string, origin int, age int, gender string",
    )
    cities = clean_cities(
        spark.createDataFrame(
            [("Alpha", "CA", "30.0", "5", "5", "10", "1", "A", "6"), ("Alpha", "CA", "30.0", "5", "5", "10", "1", "B", "4")],
            "city string, state_code string, median_age string, male_population string, female_population string,"
            " total_population string, foreign_born string, race string, count string",
        )
    )
    sheet = spark.createDataFrame([("AAA", "US-CA", "Alpha")], "iata_code string, iso_region string, municipality string")
    once = link_profiles(clean_airports(sheet), profile_cities(cities), profile_ports(travellers)).count()
    twice = link_profiles(
        clean_airports(sheet.unionByName(sheet)), profile_cities(cities), profile_ports(travellers)
    ).count()
    assert (once, twice) == (2, 4)


def test_linking_is_exact_text(spark):
    travellers = spark.createDataFrame(
        [(1, 2016, 1, "AAA", 101, 30, "M")],
        "cicid long, year int, month int, port string, origin int, age int, gender string",
    )
    cities = clean_cities(
        spark.createDataFrame(
            [("Alpha ", "CA", "30.0", "5", "5", "10", "1", "A", "6")],
            "city string, state_code string, median_age string, male_population string, female_population string,"
            " total_population string, foreign_born string, race string, count string",
        )
    )
    sheet = spark.createDataFrame(
        [("AAA", "US-CA", "Alpha"), ("AAA", "US-CA", "alpha "), ("aaa", "US-CA", "Alpha ")],
        "iata_code string, iso_region string, municipality string",
    )
    assert link_profiles(clean_airports(sheet), profile_cities(cities), profile_ports(travellers)).count() == 0


def test_city_build_keeps_empty_strings_and_parses_counts(spark):
    sheet = spark.createDataFrame(
        [
            ("", "CA", "30.5", "1234.0", "12.5", "100", "7", "A", "n/a"),
            ("Beta", "NY", "40", None, "1", "2", "3", "B", "4"),
        ],
        "city string, state_code string, median_age string, male_population string, female_population string,"
        " total_population string, foreign_born string, race string, count string",
    )
    rows = clean_cities(sheet).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["city"], r["median_age"], r["male_population"], r["female_population"], r["count"]) == (
        "", 30.5, 1234, 12, None
    )


def test_airport_quarantine_reasons_in_order(spark):
    sheet = spark.createDataFrame(
        [
            ("1", None, "US", None),
            ("2", "AAA", "US", None),
            ("3", "BBB", "US-CA", None),
            ("4", "CCC", "US-", "x"),
            ("5", "DDD", "ZZ-U-A", "y"),
        ],
        "ident string, iata_code string, iso_region string, municipality string",
    )
    reasons = {r["ident"]: r["reason"] for r in incomplete_airports(sheet).collect()}
    assert reasons == {"1": "no_iata_code", "2": "no_region", "3": "no_municipality"}
    kept = {(r["iata_code"], r["region"]) for r in clean_airports(sheet).collect()}
    assert kept == {("CCC", ""), ("DDD", "U")}
