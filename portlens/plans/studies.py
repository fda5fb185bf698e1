"""Study designs on the linked profiles: difference in differences and matched city comparison.

Both ask whether business arrivals differ with the racial diversity of the
city a port serves, beyond a plain correlation.

* Difference in differences: ports are split at the median race concentration
  of the cities they serve into a diverse and a concentrated group; for each
  pair of consecutive half-years, the mean change in log business arrivals
  of the ports observed in both is compared between the groups. Only half-years
  with arrivals in all six months count, so that missing deliveries don't pass
  for a change.
* Matched comparison: cities are grouped into strata of similar size (a
  doubling band of total population) and age (a five-year band of median
  age); within each stratum holding both kinds, the mean arrivals of diverse
  cities (concentration at or below the median) are compared with those of
  concentrated ones. Strata are compared as groups, never city by city.

* Regression: the logarithm of a city's business arrivals is explained by its
  race concentration, the concentration of the travellers' origins, and the
  city's size, age and foreign-born share, all at once.

Every step is an aggregation over ports or cities, bounded by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portlens.operators.regression import least_squares
from portlens.operators.stats import herfindahl
from portlens.plans import inputs
from portlens.plans.profiles import count_origins
from portlens.plans.sql import AIRPORTS_CTE, CITIES_CTE, TRAVELLERS_CTE, with_ctes

_MEDIAN_ACCURACY = 1_000_000
REGRESSION_TERMS = ("race_diversity", "origins_diversity", "residents_median_age", "log_population", "foreign_born_share")


def city_summary(cities: DataFrame) -> DataFrame:
    """One row per (city, state): race concentration, total population and median age."""
    return cities.groupBy("city", "state").agg(
        herfindahl("count").alias("race_diversity"),
        F.max("total_population").alias("total_population"),
        F.max("median_age").alias("median_age"),
    )


def city_ports(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (city, state, port) links through the airport bridge."""
    a = airports.select(
        F.col("region").alias("state"), F.col("municipality").alias("city"), F.col("iata_code").alias("port")
    )
    return a.join(cities.select("city", "state").distinct(), ["city", "state"], "inner").distinct()


def _split_at_median(rows: DataFrame, value: str) -> DataFrame:
    """Add ``diverse``: at or below the median concentration of all rows."""
    median = rows.agg(F.percentile_approx(value, F.lit(0.5), F.lit(_MEDIAN_ACCURACY))).scalar()
    return rows.withColumn("diverse", F.col(value) <= median)


def port_groups(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Per linked port: mean race concentration of its cities and whether it is in the diverse half."""
    links = city_ports(airports, cities).join(city_summary(cities), ["city", "state"])
    per_port = links.groupBy("port").agg(F.avg("race_diversity").alias("race_diversity")).where(
        F.col("race_diversity").isNotNull()
    )
    return _split_at_median(per_port, "race_diversity")


def difference_in_differences_of(travellers: DataFrame, airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Per pair of consecutive complete half-years: change of mean log arrivals, diverse minus concentrated ports."""
    half = (F.col("year") * 2 + F.floor((F.col("month") - 1) / 6)).cast("int")
    monthly = travellers.withColumn("half", half).groupBy("port", "half", "month").agg(F.count(F.lit(1)).alias("n"))
    complete = monthly.groupBy("half").agg(F.count_distinct("month").alias("months")).where("months = 6")
    volumes = monthly.where(F.col("port").isNotNull()).groupBy("port", "half").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("port").orderBy("half")
    changes = (
        volumes.join(complete, "half", "left_semi").join(port_groups(airports, cities), "port")
        .select("port", "diverse", "half", F.lag("half").over(w).alias("before"), (F.log("n") - F.log(F.lag("n").over(w))).alias("change"))
        .where(F.col("half") == F.col("before") + 1)
    )
    label = lambda c: F.format_string("%d-H%d", F.floor(F.col(c) / 2).cast("int"), (F.col(c) % 2 + 1).cast("int"))
    by_group = changes.groupBy("before", "half").agg(
        F.count_if(F.col("diverse")).cast("bigint").alias("n_diverse_ports"),
        F.count_if(~F.col("diverse")).cast("bigint").alias("n_concentrated_ports"),
        F.avg(F.when(F.col("diverse"), F.col("change"))).alias("diverse_change"),
        F.avg(F.when(~F.col("diverse"), F.col("change"))).alias("concentrated_change"),
    )
    return by_group.select(
        label("before").alias("period_before"), label("half").alias("period_after"),
        "n_diverse_ports", "n_concentrated_ports", "diverse_change", "concentrated_change",
        (F.col("diverse_change") - F.col("concentrated_change")).alias("did_estimate"),
    )


def matched_comparison_of(travellers: DataFrame, airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Per (population band, age band) stratum with both kinds: mean arrivals, diverse vs concentrated."""
    volumes = (
        travellers.where(F.col("port").isNotNull()).groupBy("port").agg(F.count(F.lit(1)).alias("arrivals"))
    )
    arrivals = (
        city_ports(airports, cities)
        .join(volumes, "port", "left")
        .groupBy("city", "state")
        .agg(F.coalesce(F.sum("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"))
    )
    summary = city_summary(cities).where(
        F.col("race_diversity").isNotNull()
        & (F.col("total_population") > 0)
        & F.col("median_age").isNotNull()
    )
    linked = _split_at_median(summary.join(arrivals, ["city", "state"], "inner"), "race_diversity")
    banded = linked.select(
        F.floor(F.log2(F.col("total_population"))).cast("int").alias("population_band"),
        (F.floor(F.col("median_age") / 5) * 5).cast("int").alias("age_band"),
        "diverse",
        "arrivals",
    )
    strata = banded.groupBy("population_band", "age_band").agg(
        F.count_if(F.col("diverse")).cast("bigint").alias("n_diverse_cities"),
        F.count_if(~F.col("diverse")).cast("bigint").alias("n_concentrated_cities"),
        F.avg(F.when(F.col("diverse"), F.col("arrivals"))).alias("diverse_mean_arrivals"),
        F.avg(F.when(~F.col("diverse"), F.col("arrivals"))).alias("concentrated_mean_arrivals"),
    )
    return strata.where((F.col("n_diverse_cities") > 0) & (F.col("n_concentrated_cities") > 0)).withColumn(
        "difference", F.col("diverse_mean_arrivals") - F.col("concentrated_mean_arrivals")
    )


def city_observations(travellers: DataFrame, airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city with business travellers: their number as a logarithm, and the terms that may explain it.

    A city's travellers are those at any of its ports, each counted once.
    """
    counts = count_origins(travellers.where(F.col("port").isNotNull()))
    origins = city_ports(airports, cities).join(counts, "port").groupBy("city", "state", "origin").agg(F.sum("count").alias("n"))
    volumes = origins.groupBy("city", "state").agg(F.log(F.sum("n")).alias("log_travellers"), herfindahl("n").alias("origins_diversity"))
    population = F.avg("total_population")
    features = cities.groupBy("city", "state").agg(
        herfindahl("count").alias("race_diversity"), F.avg("median_age").alias("residents_median_age"),
        F.when(population > 0, F.log(population)).alias("log_population"), F.try_divide(F.avg("foreign_born"), population).alias("foreign_born_share"),
    )
    return volumes.join(features, ["city", "state"]).select("city", "state", "log_travellers", *REGRESSION_TERMS)


# ---------------------------------------------------------------- jobs


def diversity_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regression of a city's business travellers on its diversity, size, age and foreign-born share."""
    rows = city_observations(inputs.travellers(spark, folder), inputs.airports(spark, folder), inputs.cities(spark, folder))
    return least_squares(rows, "log_travellers", REGRESSION_TERMS, count="n_cities")



def difference_in_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Difference in differences of log business arrivals, diverse vs concentrated ports, per pair of half-years."""
    return difference_in_differences_of(
        inputs.travellers(spark, folder), inputs.airports(spark, folder), inputs.cities(spark, folder)
    )


def matched_city_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrivals of diverse vs concentrated cities within strata of similar size and age."""
    return matched_comparison_of(
        inputs.travellers(spark, folder), inputs.airports(spark, folder), inputs.cities(spark, folder)
    )


# ---------------------------------------------------------------- results stated in SQL

_STUDY_CTES = with_ctes(TRAVELLERS_CTE, CITIES_CTE, AIRPORTS_CTE) + """
, cs AS (
    SELECT city, state,
           CASE WHEN count("count") = count(*) AND sum(CAST("count" AS DOUBLE)) <> 0
                THEN sum(CAST("count" AS DOUBLE) * "count") / pow(sum(CAST("count" AS DOUBLE)), 2) END
               AS race_diversity,
           max(total_population) AS total_population, max(median_age) AS median_age
    FROM c GROUP BY city, state
)
, cp AS (
    SELECT DISTINCT cd.city, cd.state, a.iata_code AS port
    FROM a JOIN (SELECT DISTINCT city, state FROM c) cd ON cd.state = a.region AND cd.city = a.municipality
)
"""

DIFFERENCE_IN_DIFFERENCES_SQL = _STUDY_CTES + """
, pg0 AS (
    SELECT port, avg(race_diversity) AS race_diversity FROM cp JOIN cs USING (city, state)
    GROUP BY port HAVING avg(race_diversity) IS NOT NULL
)
, pg AS (SELECT port, race_diversity <= (SELECT quantile_disc(race_diversity, 0.5) FROM pg0) AS diverse FROM pg0)
, m AS (SELECT port, month, year * 2 + CAST(floor((month - 1) / 6) AS INTEGER) AS half FROM t)
, full_half AS (SELECT half FROM m GROUP BY half HAVING count(DISTINCT month) = 6)
, v AS (SELECT port, half, count(*) AS n FROM m JOIN full_half USING (half) WHERE port IS NOT NULL GROUP BY port, half)
, ch AS (
    SELECT b.port, pg.diverse, b.half AS before, f.half AS after, ln(f.n) - ln(b.n) AS change
    FROM v b JOIN v f ON f.port = b.port AND f.half = b.half + 1 JOIN pg ON pg.port = b.port
)
SELECT (before // 2) || '-H' || (before % 2 + 1) AS period_before, (after // 2) || '-H' || (after % 2 + 1) AS period_after,
       count(*) FILTER (WHERE diverse) AS n_diverse_ports,
       count(*) FILTER (WHERE NOT diverse) AS n_concentrated_ports,
       avg(change) FILTER (WHERE diverse) AS diverse_change,
       avg(change) FILTER (WHERE NOT diverse) AS concentrated_change,
       avg(change) FILTER (WHERE diverse) - avg(change) FILTER (WHERE NOT diverse) AS did_estimate
FROM ch GROUP BY before, after
"""

MATCHED_CITY_COMPARISON_SQL = _STUDY_CTES + """
, v AS (SELECT port, count(*) AS arrivals FROM t WHERE port IS NOT NULL GROUP BY port)
, ca AS (
    SELECT city, state, CAST(coalesce(sum(arrivals), 0) AS BIGINT) AS arrivals
    FROM cp LEFT JOIN v USING (port) GROUP BY city, state
)
, s AS (
    SELECT * FROM cs WHERE race_diversity IS NOT NULL AND total_population > 0 AND median_age IS NOT NULL
)
, b AS (
    SELECT CAST(floor(log2(total_population)) AS INTEGER) AS population_band,
           CAST(floor(median_age / 5) * 5 AS INTEGER) AS age_band,
           race_diversity <= (SELECT quantile_disc(race_diversity, 0.5) FROM s JOIN ca USING (city, state))
               AS diverse,
           arrivals
    FROM s JOIN ca USING (city, state)
)
SELECT population_band, age_band,
       count(*) FILTER (WHERE diverse) AS n_diverse_cities,
       count(*) FILTER (WHERE NOT diverse) AS n_concentrated_cities,
       avg(arrivals) FILTER (WHERE diverse) AS diverse_mean_arrivals,
       avg(arrivals) FILTER (WHERE NOT diverse) AS concentrated_mean_arrivals,
       avg(arrivals) FILTER (WHERE diverse) - avg(arrivals) FILTER (WHERE NOT diverse) AS difference
FROM b GROUP BY population_band, age_band
HAVING count(*) FILTER (WHERE diverse) > 0 AND count(*) FILTER (WHERE NOT diverse) > 0
"""

# The observations of the regression, one row per city.
CITY_OBSERVATIONS_SQL = with_ctes(TRAVELLERS_CTE, CITIES_CTE, AIRPORTS_CTE) + """
, v AS (
    SELECT c.city, c.state, t.origin, count(*) AS n
    FROM (SELECT DISTINCT city, state FROM c) c JOIN t ON EXISTS (
        SELECT 1 FROM a WHERE a.municipality = c.city AND a.region = c.state AND a.iata_code = t.port)
    GROUP BY ALL
), o AS (
    SELECT city, state, ln(sum(n)) AS log_travellers, sum(CAST(n AS DOUBLE) * n) / pow(sum(n), 2) AS origins_diversity
    FROM v GROUP BY ALL
), f AS (
    SELECT city, state,
           CASE WHEN count("count") = count(*) AND sum("count") <> 0
                THEN sum(CAST("count" AS DOUBLE) * "count") / pow(sum(CAST("count" AS DOUBLE)), 2) END AS race_diversity,
           avg(median_age) AS residents_median_age,
           CASE WHEN avg(total_population) > 0 THEN ln(avg(total_population)) END AS log_population,
           CASE WHEN avg(total_population) <> 0 THEN avg(foreign_born) / avg(total_population) END AS foreign_born_share
    FROM c GROUP BY ALL
)
SELECT city, state, log_travellers, race_diversity, origins_diversity, residents_median_age, log_population, foreign_born_share
FROM o JOIN f USING (city, state)
"""
