"""Shared SQL fragments of the statements that restate each job's result.

Every job that can be stated in plain SQL carries that statement next to its
code (``*_SQL`` constants). The statements run on an independent SQL engine over
the three delivered tables, registered as views ``arrivals``,
``city_demographics`` and ``airport_codes``, and the tests compare them with
the Spark jobs. These fragments spell out the cleaning once.
"""

from __future__ import annotations

from portlens.functions.columns import delivery_file_names
from portlens.schemas import INVALID_ORIGIN_CODES

DENY_LIST_SQL = ", ".join(str(c) for c in INVALID_ORIGIN_CODES)


def travellers_cte(extra_condition: str = "", name: str = "t") -> str:
    """Cleaned business travellers; ``extra_condition`` narrows the raw rows further."""
    return f"""
{name} AS (
    SELECT CAST(trunc(cicid) AS BIGINT) AS cicid,
           CAST(trunc(i94yr) AS INTEGER) AS year,
           CAST(trunc(i94mon) AS INTEGER) AS month,
           i94port AS port,
           CAST(trunc(i94cit) AS INTEGER) AS origin,
           CAST(trunc(i94bir) AS INTEGER) AS age,
           gender
    FROM arrivals
    WHERE i94visa = 1 AND i94cit IS NOT NULL AND i94cit NOT IN ({DENY_LIST_SQL})
      AND i94bir IS NOT NULL {extra_condition}
)"""


# The twelve delivery files of 2016.
YEAR_2016_FILES_SQL = ", ".join(f"'{name}'" for name in delivery_file_names(2016))

# Cleaned business travellers over every delivered file.
TRAVELLERS_CTE = travellers_cte()

# Cleaned business travellers of the 2016 build (its twelve delivery files only).
YEAR_2016_TRAVELLERS_CTE = travellers_cte(f"AND source_file IN ({YEAR_2016_FILES_SQL})")

# Cleaned city rows: nine columns, complete rows, numbers typed.
CITIES_CTE = """
c AS (
    SELECT city, state_code AS state,
           TRY_CAST(median_age AS DOUBLE) AS median_age,
           CAST(trunc(TRY_CAST(male_population AS DOUBLE)) AS BIGINT) AS male_population,
           CAST(trunc(TRY_CAST(female_population AS DOUBLE)) AS BIGINT) AS female_population,
           CAST(trunc(TRY_CAST(total_population AS DOUBLE)) AS BIGINT) AS total_population,
           CAST(trunc(TRY_CAST(foreign_born AS DOUBLE)) AS BIGINT) AS foreign_born,
           race,
           CAST(trunc(TRY_CAST("count" AS DOUBLE)) AS BIGINT) AS "count"
    FROM city_demographics
    WHERE city IS NOT NULL AND state_code IS NOT NULL AND median_age IS NOT NULL
      AND male_population IS NOT NULL AND female_population IS NOT NULL
      AND total_population IS NOT NULL AND foreign_born IS NOT NULL
      AND race IS NOT NULL AND "count" IS NOT NULL
)"""

# Cleaned airport bridge rows.
AIRPORTS_CTE = """
a AS (
    SELECT iata_code, region, municipality
    FROM (
        SELECT iata_code,
               CASE WHEN len(string_split(iso_region, '-')) >= 2
                    THEN string_split(iso_region, '-')[2] END AS region,
               municipality
        FROM airport_codes
    )
    WHERE iata_code IS NOT NULL AND region IS NOT NULL AND municipality IS NOT NULL
)"""

# Port profile (exact lower median), one row per non-NULL port.
PORT_PROFILE_CTE = """
oc AS (
    SELECT port, origin, count(*) AS n FROM t WHERE port IS NOT NULL GROUP BY port, origin
),
od AS (
    SELECT port, CAST(sum(n) AS BIGINT) AS total_immigrants,
           sum(CAST(n AS DOUBLE) * n) / pow(sum(CAST(n AS DOUBLE)), 2) AS origins_diversity
    FROM oc GROUP BY port
),
md AS (
    SELECT port, CAST(quantile_disc(age, 0.5) AS INTEGER) AS immigrants_median_age
    FROM t WHERE port IS NOT NULL GROUP BY port
),
r AS (
    SELECT od.port, total_immigrants, origins_diversity, immigrants_median_age
    FROM od JOIN md ON od.port = md.port
)"""

# City profile: one row per city row.
CITY_PROFILE_CTE = """
rd AS (
    SELECT city, state,
           CASE WHEN count("count") = count(*) AND sum(CAST("count" AS DOUBLE)) <> 0
                THEN sum(CAST("count" AS DOUBLE) * "count") / pow(sum(CAST("count" AS DOUBLE)), 2) END
               AS race_diversity
    FROM c GROUP BY city, state
),
p AS (
    SELECT c.city, c.state, rd.race_diversity, c.median_age AS residents_median_age
    FROM c JOIN rd ON c.city = rd.city AND c.state = rd.state
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes)
