"""Lake schemas, column mappings and the cleaning constants shared by every job.

The lake holds three tables:

* ``travellers`` - one row per business arrival, partitioned by ``port`` then ``year``;
* ``cities``     - one row per (city, state, race category) of the demographics sheet;
* ``airports``   - the bridge from an airport code to the (state, city) it serves.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Origin (citizenship) codes that do not name a real country; business arrivals
# carrying one of them are rejected by the traveller build.
INVALID_ORIGIN_CODES: tuple[int, ...] = (
    0, 54, 100, 106, 134, 187, 190, 200, 219, 238, 239, 277, 293, 300, 311, 319,
    365, 394, 395, 400, 403, 404, 407, 471, 485, 501, 503, 505, 506, 574, 583, 589,
    592, 700, 705, 710, 712, 719, 720, 730, 731, 737, 739, 740, 741, 753, 755, 791,
    849, 914, 944, 996, 999,
)

# Visa class of business travellers.
BUSINESS_VISA = 1

# Lower-case English month abbreviations, January first, as used in the monthly
# delivery file names (i94_<mon><yy>_sub.sas7bdat).
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# Name pattern of a monthly delivery file: month token between the prefix and suffix.
DELIVERY_FILE_PREFIX = "i94_"
DELIVERY_FILE_SUFFIX = "_sub.sas7bdat"

TRAVELLERS_SCHEMA = StructType([
    StructField("cicid", LongType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("port", StringType()),
    StructField("origin", IntegerType()),
    StructField("age", IntegerType()),
    StructField("gender", StringType()),
])
TRAVELLERS_COLUMNS = tuple(TRAVELLERS_SCHEMA.fieldNames())
TRAVELLERS_PARTITIONS = ("port", "year")

CITIES_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("median_age", DoubleType()),
    StructField("male_population", LongType()),
    StructField("female_population", LongType()),
    StructField("total_population", LongType()),
    StructField("foreign_born", LongType()),
    StructField("race", StringType()),
    StructField("count", LongType()),
])
CITIES_COLUMNS = tuple(CITIES_SCHEMA.fieldNames())

AIRPORTS_SCHEMA = StructType([
    StructField("iata_code", StringType()),
    StructField("region", StringType()),
    StructField("municipality", StringType()),
])
AIRPORTS_COLUMNS = tuple(AIRPORTS_SCHEMA.fieldNames())

# Raw arrival columns the traveller build reads, with the type the monthly files
# deliver (every number is a double in the statistical-package format).
ARRIVAL_INPUT_TYPES: dict[str, str] = {
    "cicid": "double",
    "i94yr": "double",
    "i94mon": "double",
    "i94cit": "double",
    "i94bir": "double",
    "i94visa": "double",
    "i94port": "string",
    "gender": "string",
    "source_file": "string",
}

# Variables of a monthly arrival file, in file order, with the type they decode to.
ARRIVAL_FILE_VARIABLES: tuple[tuple[str, str], ...] = (
    ("cicid", "double"), ("i94yr", "double"), ("i94mon", "double"), ("i94cit", "double"),
    ("i94res", "double"), ("i94port", "string"), ("arrdate", "double"), ("i94mode", "double"),
    ("i94addr", "string"), ("depdate", "double"), ("i94bir", "double"), ("i94visa", "double"),
    ("count", "double"), ("dtadfile", "string"), ("visapost", "string"), ("occup", "string"),
    ("entdepa", "string"), ("entdepd", "string"), ("entdepu", "string"), ("matflag", "string"),
    ("biryear", "double"), ("dtaddto", "string"), ("gender", "string"), ("insnum", "string"),
    ("airline", "string"), ("admnum", "double"), ("fltno", "string"), ("visatype", "string"),
)

# Raw arrival columns kept by the monthly ingest, in output order.
MONTHLY_INGEST_COLUMNS: tuple[str, ...] = (
    "cicid", "i94yr", "i94mon", "i94port", "i94cit", "i94res", "i94bir",
    "i94visa", "gender", "source_file",
)

# Sheet header -> lake column for the city build. The published sheet uses
# title-case headers ("City", "State Code", ...); the delivered tables already
# use the lake spelling, so both are accepted (see sources.sheets).
CITY_SHEET_COLUMNS: dict[str, str] = {
    "city": "city",
    "state_code": "state",
    "median_age": "median_age",
    "male_population": "male_population",
    "female_population": "female_population",
    "total_population": "total_population",
    "foreign_born": "foreign_born",
    "race": "race",
    "count": "count",
}
CITY_SHEET_TITLE_HEADERS: dict[str, str] = {
    "City": "city",
    "State Code": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Foreign-born": "foreign_born",
    "Race": "race",
    "Count": "count",
}
CITY_COUNT_COLUMNS: tuple[str, ...] = (
    "male_population", "female_population", "total_population", "foreign_born", "count",
)

# Every column of the delivered city sheet, in the sheet's order.
CITY_SHEET_ALL_COLUMNS: tuple[str, ...] = (
    "city", "state", "median_age", "male_population", "female_population",
    "total_population", "number_of_veterans", "foreign_born",
    "average_household_size", "state_code", "race", "count",
)

# Every column of the delivered airport sheet, in the sheet's order.
AIRPORT_SHEET_ALL_COLUMNS: tuple[str, ...] = (
    "ident", "type", "name", "elevation_ft", "continent", "iso_country",
    "iso_region", "municipality", "gps_code", "iata_code", "local_code",
    "coordinates",
)

# The five profile features of the analysis table, in correlation order.
FEATURES: tuple[str, ...] = (
    "race_diversity",
    "residents_median_age",
    "total_immigrants",
    "origins_diversity",
    "immigrants_median_age",
)
