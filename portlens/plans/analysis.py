"""Linking port profiles to city profiles, and correlating their features.

The analysis table joins three small aggregates: airport rows (the bridge),
city-profile rows and port-profile rows. All three are bounded by the number
of airports, city rows and ports, not by traveller volume, so the joins are
cheap; Spark picks broadcast or sort-merge from their measured sizes at run
time (adaptive execution), with no hint that could broadcast an unchecked side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.operators.bootstrap import correlation_intervals
from portlens.operators.ranks import rank_correlation_matrix
from portlens.operators.stats import correlation_matrix
from portlens.plans import inputs
from portlens.plans.profiles import profile_cities, profile_ports
from portlens.plans.sql import (
    AIRPORTS_CTE,
    CITIES_CTE,
    CITY_PROFILE_CTE,
    PORT_PROFILE_CTE,
    TRAVELLERS_CTE,
    with_ctes,
)
from portlens.schemas import FEATURES
from portlens.session import shared_dir

ANALYSIS_COLUMNS = ("port", "city", "state", *FEATURES)



def link_profiles(airports: DataFrame, city_profile: DataFrame, port_profile: DataFrame) -> DataFrame:
    """Analysis rows: airport x city-profile row (same state and city) x port profile (same code).

    Matching is exact; NULL matches nothing; unmatched rows of any side vanish,
    and repeated airport rows or city race rows multiply rows.
    """
    a = airports.alias("a")
    p = city_profile.alias("p")
    r = port_profile.alias("r")
    linked = a.join(
        p, (F.col("p.state") == F.col("a.region")) & (F.col("p.city") == F.col("a.municipality")), "inner"
    ).join(r, F.col("r.port") == F.col("a.iata_code"), "inner")
    return linked.select(
        F.col("a.iata_code").alias("port"),
        F.col("p.city").alias("city"),
        F.col("p.state").alias("state"),
        F.col("p.race_diversity").alias("race_diversity"),
        F.col("p.residents_median_age").alias("residents_median_age"),
        F.col("r.total_immigrants").alias("total_immigrants"),
        F.col("r.origins_diversity").alias("origins_diversity"),
        F.col("r.immigrants_median_age").alias("immigrants_median_age"),
    )


def one_row_per_city(city_profile: DataFrame) -> DataFrame:
    """City profile reduced to one row per distinct (city, state, index, median age)."""
    return city_profile.select("city", "state", "race_diversity", "residents_median_age").distinct()


def complete_features(analysis: DataFrame) -> DataFrame:
    """Analysis rows with every feature present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return analysis.where(cond)


def pack_features(analysis: DataFrame) -> DataFrame:
    """Each complete analysis row's five features as one ordered array of doubles."""
    return complete_features(analysis).select(
        "port", "city", "state", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    )


def feature_vectors(packed: DataFrame, column: str = "features") -> DataFrame:
    """Replace the packed feature array by an ML vector, for ``pyspark.ml`` statistics and models."""
    from pyspark.ml.functions import array_to_vector

    return packed.withColumn(column, array_to_vector(F.col(column)))


def analysis_frame(spark: SparkSession, folder: str, per_city: bool = False) -> DataFrame:
    """The analysis table from the delivered tables; ``per_city`` counts each city once."""
    cities = profile_cities(inputs.cities(spark, folder))
    if per_city:
        cities = one_row_per_city(cities)
    return link_profiles(inputs.airports(spark, folder), cities, profile_ports(inputs.travellers(spark, folder)))


def correlation_confidence_of(analysis: DataFrame) -> DataFrame:
    """Per pair of different features: Pearson's and the rank correlation, and a 95 % interval over redrawn cities."""
    shared_dir(analysis.sparkSession)
    rows = analysis.select("city", "state", *FEATURES).na.drop("any", subset=list(FEATURES)).checkpoint()
    place = {c: k for k, c in enumerate(FEATURES)}
    order = F.create_map(*[F.lit(v) for item in place.items() for v in item])
    pearson = correlation_matrix(rows, FEATURES, value_name="pearson").where(order[F.col("feature_x")] < order[F.col("feature_y")])
    spearman = rank_correlation_matrix(rows, FEATURES, value_name="spearman")
    joined = pearson.join(spearman, ["feature_x", "feature_y"]).join(correlation_intervals(rows, FEATURES, ["city", "state"]), ["feature_x", "feature_y"], "left")
    defined = lambda c: F.when(F.col("pearson").isNotNull(), F.col(c)).alias(c)
    return joined.select("feature_x", "feature_y", "pearson", "spearman", defined("low"), defined("high"))


def linked_port_share(port_profile: DataFrame, airports: DataFrame, cities: DataFrame) -> DataFrame:
    """One row: ports and travellers whose port reaches a city through the bridge."""
    a = airports.alias("a")
    c = cities.select("city", "state").distinct().alias("c")
    reachable = (
        a.join(c, (F.col("c.state") == F.col("a.region")) & (F.col("c.city") == F.col("a.municipality")), "left_semi")
        .select(F.col("iata_code").alias("port"))
        .distinct()
        .withColumn("_linked", F.lit(True))
    )
    flagged = port_profile.select("port", "total_immigrants").join(reachable, "port", "left")
    linked = F.col("_linked").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ports"),
        F.count_if(linked).cast("bigint").alias("n_linked_ports"),
        F.coalesce(F.sum("total_immigrants"), F.lit(0)).cast("bigint").alias("n_travellers"),
        F.coalesce(F.sum(F.when(linked, F.col("total_immigrants"))), F.lit(0)).cast("bigint").alias(
            "n_linked_travellers"
        ),
    ).withColumn(
        "linked_share", F.try_divide(F.col("n_linked_travellers").cast("double"), F.col("n_travellers"))
    )


# ---------------------------------------------------------------- jobs


def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Port profiles linked to city profiles through the airport bridge."""
    return analysis_frame(spark, folder)


def diversity_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation matrix of the five profile features, 25 labelled rows."""
    return correlation_matrix(analysis_frame(spark, folder), FEATURES)


def diversity_correlation_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix with each city counted once instead of once per race row."""
    return correlation_matrix(analysis_frame(spark, folder, per_city=True), FEATURES)


def correlation_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the feature correlations can be trusted: rank correlation and a 95 % interval for each pair."""
    return correlation_confidence_of(analysis_frame(spark, folder))


def analysis_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete analysis row's features packed into one ordered vector."""
    return pack_features(analysis_frame(spark, folder))


def unmatched_port_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of business travellers whose port reaches a city profile through the bridge."""
    return linked_port_share(
        profile_ports(inputs.travellers(spark, folder)), inputs.airports(spark, folder), inputs.cities(spark, folder)
    )


# ---------------------------------------------------------------- results stated in SQL

_ANALYSIS_CTES = with_ctes(TRAVELLERS_CTE, CITIES_CTE, AIRPORTS_CTE, PORT_PROFILE_CTE, CITY_PROFILE_CTE)

ANALYSIS_TABLE_SQL = _ANALYSIS_CTES + """
SELECT a.iata_code AS port, p.city, p.state, p.race_diversity, p.residents_median_age,
       r.total_immigrants, r.origins_diversity, r.immigrants_median_age
FROM a JOIN p ON p.state = a.region AND p.city = a.municipality
       JOIN r ON r.port = a.iata_code
"""


def _correlation_sql(per_city: bool) -> str:
    city_rows = "(SELECT DISTINCT city, state, race_diversity, residents_median_age FROM p)" if per_city else "p"
    names = list(FEATURES)
    cells = []
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            if i == j:
                value = "1.0"
            else:
                value = (
                    f"CASE WHEN var_pop({x}) > 0 AND var_pop({y}) > 0 "
                    f"THEN covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})) END"
                )
            source = "" if i == j else " FROM f"
            cells.append(f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, CAST({value} AS DOUBLE) AS corr{source}")
    return (
        _ANALYSIS_CTES
        + f""",
ft AS (
    SELECT CAST(p.race_diversity AS DOUBLE) AS race_diversity,
           CAST(p.residents_median_age AS DOUBLE) AS residents_median_age,
           CAST(r.total_immigrants AS DOUBLE) AS total_immigrants,
           CAST(r.origins_diversity AS DOUBLE) AS origins_diversity,
           CAST(r.immigrants_median_age AS DOUBLE) AS immigrants_median_age
    FROM a JOIN {city_rows} p ON p.state = a.region AND p.city = a.municipality
           JOIN r ON r.port = a.iata_code
),
f AS (
    SELECT * FROM ft
    WHERE race_diversity IS NOT NULL AND residents_median_age IS NOT NULL
      AND total_immigrants IS NOT NULL AND origins_diversity IS NOT NULL
      AND immigrants_median_age IS NOT NULL
)
"""
        + "\nUNION ALL\n".join(cells)
    )


DIVERSITY_CORRELATION_SQL = _correlation_sql(per_city=False)
DIVERSITY_CORRELATION_PER_CITY_SQL = _correlation_sql(per_city=True)

UNMATCHED_PORT_SHARE_SQL = with_ctes(TRAVELLERS_CTE, CITIES_CTE, AIRPORTS_CTE, PORT_PROFILE_CTE) + """
, linked AS (
    SELECT DISTINCT a.iata_code AS port FROM a
    WHERE EXISTS (SELECT 1 FROM c WHERE c.state = a.region AND c.city = a.municipality)
)
SELECT CAST(count(*) AS BIGINT) AS n_ports,
       CAST(count(linked.port) AS BIGINT) AS n_linked_ports,
       CAST(coalesce(sum(total_immigrants), 0) AS BIGINT) AS n_travellers,
       CAST(coalesce(sum(CASE WHEN linked.port IS NOT NULL THEN total_immigrants END), 0) AS BIGINT)
           AS n_linked_travellers,
       CASE WHEN coalesce(sum(total_immigrants), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(CASE WHEN linked.port IS NOT NULL THEN total_immigrants END), 0) AS DOUBLE)
                 / sum(total_immigrants) END AS linked_share
FROM r LEFT JOIN linked ON r.port = linked.port
"""
