"""The nearest of many places on the earth, searched outwards from each point through grid cells.

Places are points of the unit sphere, and cells are cubes around them, so the
poles and the date line need no care. A point looks at its own cell and the 26
around it: these hold every place within one edge length. Points that find none
that near look again in larger cells; each round leaves fewer of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import asin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.session import shared_dir

EARTH_RADIUS_KM = 6371.0
#: Edge of the first cells in earth radii (50 km), and by how much each round's cells exceed the last.
FIRST_EDGE, GROWTH = 1 / 128, 4


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points in degrees; under one metre it is 0."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    return F.when(km < 0.001, 0.0).otherwise(km)


def _cell(edge: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(axis / edge).cast("int") for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_places(points: DataFrame, places: DataFrame, keys: Sequence[str], place: str) -> DataFrame:
    """For each ``keys`` of ``points``, the nearest ``place`` and its ``distance_km``.

    Both tables have ``latitude`` and ``longitude`` in degrees, without NULLs. A key
    may have several points and a place several positions; the shortest distance
    between any of them counts, and of equally near places the smallest. Without
    places there are no rows.
    """
    shared_dir(points.sparkSession)
    keys = list(keys)
    places = places.select(place, "latitude", "longitude").distinct().checkpoint()
    left, edge = points.select(*keys, "latitude", "longitude").distinct().checkpoint(), FIRST_EDGE
    none = left.select(*keys, F.lit(None).cast(places.schema[place].dataType).alias(place), F.lit(0.0).alias("distance_km")).where("false")
    if places.isEmpty():
        return none
    found = [none]
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    while not left.isEmpty():
        x, y, z = _cell(edge)
        asked = left.select("*", x.alias("x"), y.alias("y"), z.alias("z"))
        for axis in "xyz":
            asked = asked.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        there = places.select(F.col(place).alias("_place"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), x.alias("x"), y.alias("y"), z.alias("z"))
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        best = asked.join(there, ["x", "y", "z"]).groupBy(*keys).agg(F.min(F.struct(distance.alias("km"), "_place")).alias("best"))
        if edge < 2:  # larger cells reach all around the earth
            best = best.where(F.col("best.km") < 0.999 * 2 * EARTH_RADIUS_KM * asin(edge / 2))
        best = best.select(*keys, F.col("best._place").alias(place), F.col("best.km").alias("distance_km")).checkpoint()
        found.append(best)
        left, edge = left.join(best, keys, "left_anti").checkpoint(), edge * GROWTH
    return reduce(DataFrame.unionByName, found)
