"""A hand-checkable fixture run end to end: sheets as text files, the lake, profiles, correlation.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from portlens.operators.cleaning import clean_airports, clean_cities, clean_travellers
from portlens.operators.stats import correlation_matrix
from portlens.plans.analysis import link_profiles, one_row_per_city
from portlens.plans.profiles import profile_cities, profile_ports
from portlens.schemas import CITY_SHEET_TITLE_HEADERS, FEATURES
from portlens.sources.sheets import read_airport_csv, read_city_csv

ARRIVALS = [
    # cicid, year, month, port, origin, age, visa, gender
    (1, 2016, 1, "AAA", 101, 20, 1, "M"),
    (2, 2016, 1, "AAA", 101, 30, 1, "F"),
    (3, 2016, 1, "AAA", 102, 40, 1, None),
    (1, 2016, 2, "AAA", 103, 50, 1, "F"),
    (5, 2016, 1, "BBB", 101, 25, 1, "M"),
    (6, 2016, 2, "BBB", 101, 35, 1, "M"),
    (7, 2016, 1, "CCC", 102, 35, 1, "F"),
    (8, 2016, 2, "CCC", 102, 45, 1, "M"),
    (9, 2016, 2, "CCC", 104, 55, 1, "F"),
    (10, 2016, 2, "ZZZ", 101, 60, 1, "M"),
    (11, 2016, 1, "AAA", 101, 33, 2, "M"),  # not a business visa
    (12, 2016, 1, "AAA", 999, 33, 1, "M"),  # invalid origin
    (13, 2016, 1, "AAA", None, 33, 1, "M"),  # no origin
    (14, 2016, 2, "BBB", 102, None, 1, "F"),  # no age
]

CITIES = """City;State Code;Median Age;Male Population;Female Population;Total Population;Foreign-born;Race;Count
Alpha;CA;30.0;50;50;100;10;A;50
Alpha;CA;30.0;50;50;100;10;B;50
Beta;NY;40.0;50;50;100;10;A;50
Beta;NY;40.0;50;50;100;10;B;25
Beta;NY;40.0;50;50;100;10;C;25
Alpha;TX;35.0;50;50;100;10;A;100
Gamma;FL;50.0;;50;100;10;A;100
"""

AIRPORTS = """note,iata_code,iso_region,municipality
,AAA,US-CA,Alpha
,BBB,US-NY,Beta
,CCC,US-TX,Alpha
,DDD,US-FL,Gamma
,,US-CA,Alpha
,EEE,US-CA,
,FFF,ZZ-U-A,Delta
"""

DEFAULT = {
    ("race_diversity", "residents_median_age"): -0.331906,
    ("race_diversity", "total_immigrants"): 0.331906,
    ("race_diversity", "origins_diversity"): -0.487179,
    ("race_diversity", "immigrants_median_age"): 0.997785,
    ("residents_median_age", "total_immigrants"): -1.0,
    ("residents_median_age", "origins_diversity"): 0.985494,
    ("residents_median_age", "immigrants_median_age"): -0.393919,
    ("total_immigrants", "origins_diversity"): -0.985494,
    ("total_immigrants", "immigrants_median_age"): 0.393919,
    ("origins_diversity", "immigrants_median_age"): -0.544191,
}
PER_CITY = {
    ("race_diversity", "residents_median_age"): -0.188982,
    ("race_diversity", "total_immigrants"): 0.188982,
    ("race_diversity", "origins_diversity"): -0.416173,
    ("race_diversity", "immigrants_median_age"): 0.998625,
    ("residents_median_age", "total_immigrants"): -1.0,
    ("residents_median_age", "origins_diversity"): 0.97155,
    ("residents_median_age", "immigrants_median_age"): -0.240192,
    ("total_immigrants", "origins_diversity"): -0.97155,
    ("total_immigrants", "immigrants_median_age"): 0.240192,
    ("origins_diversity", "immigrants_median_age"): -0.46326,
}

RAW_SCHEMA = StructType([
    StructField("cicid", DoubleType()),
    StructField("i94yr", DoubleType()),
    StructField("i94mon", DoubleType()),
    StructField("i94port", StringType()),
    StructField("i94cit", DoubleType()),
    StructField("i94bir", DoubleType()),
    StructField("i94visa", DoubleType()),
    StructField("gender", StringType()),
])


@pytest.fixture()
def golden(spark, tmp_path):
    rows = [tuple(float(v) if isinstance(v, int) else v for v in r) for r in ARRIVALS]
    arrivals = spark.createDataFrame(rows, RAW_SCHEMA)
    (tmp_path / "cities.csv").write_text(CITIES, encoding="utf-8")
    (tmp_path / "airports.csv").write_text(AIRPORTS, encoding="utf-8")
    cities = clean_cities(read_city_csv(spark, str(tmp_path / "cities.csv")), CITY_SHEET_TITLE_HEADERS)
    airports = clean_airports(read_airport_csv(spark, str(tmp_path / "airports.csv")))
    return clean_travellers(arrivals), cities, airports


def test_cleaning_counts(golden):
    travellers, cities, airports = golden
    assert travellers.count() == 10
    assert cities.count() == 6
    assert airports.count() == 5


def test_analysis_table(golden):
    travellers, cities, airports = golden
    table = link_profiles(airports, profile_cities(cities), profile_ports(travellers)).collect()
    assert len(table) == 6
    by_port = {}
    for r in table:
        by_port.setdefault(r["port"], []).append(r)
    assert {p: len(v) for p, v in by_port.items()} == {"AAA": 2, "BBB": 3, "CCC": 1}
    expected = {
        "AAA": (0.5, 30.0, 4, 0.375, 30),
        "BBB": (0.375, 40.0, 2, 1.0, 25),
        "CCC": (1.0, 35.0, 3, 0.555556, 45),
    }
    for port, rows in by_port.items():
        for r in rows:
            got = (r["race_diversity"], r["residents_median_age"], r["total_immigrants"],
                   round(r["origins_diversity"], 6), r["immigrants_median_age"])
            assert got == expected[port]


@pytest.mark.parametrize("per_city,expected", [(False, DEFAULT), (True, PER_CITY)])
def test_correlation_matrix(golden, per_city, expected):
    travellers, cities, airports = golden
    city_rows = profile_cities(cities)
    if per_city:
        city_rows = one_row_per_city(city_rows)
    table = link_profiles(airports, city_rows, profile_ports(travellers))
    matrix = {(r["feature_x"], r["feature_y"]): r["corr"] for r in correlation_matrix(table, FEATURES).collect()}
    assert len(matrix) == 25
    for f in FEATURES:
        assert matrix[(f, f)] == 1.0
    for (x, y), value in expected.items():
        assert round(matrix[(x, y)], 6) == value
        assert round(matrix[(y, x)], 6) == value
