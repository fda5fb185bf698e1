"""Nearest places and close spellings against brute force, on rows made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from helpers import duck
from portlens.operators.nearest import nearest_places
from portlens.operators.spelling import close_spellings
from portlens.plans import places
from portlens.plans.sql import CITIES_CTE, with_ctes


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def distance(a, b):
    (la, oa), (lb, ob) = [(math.radians(p), math.radians(q)) for p, q in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    km = 2 * 6371 * math.asin(math.sqrt(min(1, h)))
    return 0.0 if km < 0.001 else km


def test_nearest_places_equal_brute_force_near_poles_and_date_line(spark):
    draw = random.Random(9)
    spots = [(90.0, 0.0), (-90.0, 50.0), (89.9, 10.0), (89.9, -170.0), (0.0, 180.0), (0.0, -180.0), (0.1, 179.9), (0.1, -179.9), (52.0, 13.0)]
    spots += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(150)]
    points = [(i % 60, *spot) for i, spot in enumerate(spots)]
    for targets in ([("b", 1.0, 2.0), ("a", 1.0, 2.0)], [(f"p{i % 25}", *draw.choice(spots)) for i in range(40)]):
        found = nearest_places(
            spark.createDataFrame(points, "city int, latitude double, longitude double"), spark.createDataFrame(targets, "port string, latitude double, longitude double"), ["city"], "port"
        )
        got = {r.city: (r.distance_km, r.port) for r in found.collect()}
        want = {c: min((distance(p[1:], t[1:]), t[0]) for p in points if p[0] == c for t in targets) for c in range(60)}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[c][0], want[c][0], abs_tol=1e-6) for c in want)
        assert sum(got[c][1] != want[c][1] for c in want) == 0
    none = spark.createDataFrame([], "port string, latitude double, longitude double")
    assert nearest_places(spark.createDataFrame(points, "city int, latitude double, longitude double"), none, ["city"], "port").count() == 0


def test_close_spellings_miss_no_pair(spark):
    draw = random.Random(2)
    some = lambda: "".join(draw.choices("abé ", k=draw.choice([0, 1, 2, 3, 5, 8, 12])))
    words, names = {(draw.choice("XY"), some()) for _ in range(250)}, {(draw.choice("XY"), some()) for _ in range(250)}
    long = "San " * 90
    words |= {("X", long + "a"), ("Y", None), (None, "a")}
    names |= {("X", long), ("X", "b" + long), ("Y", long), ("Y", None)}
    got = close_spellings(spark.createDataFrame(list(words), "state string, word string"), spark.createDataFrame(list(names), "state string, name string"), "state", "word", "name")
    want = {(s, w, n, edits(w, n)) for s, w in words for t, n in names if s is not None and s == t and w is not None and n is not None and abs(len(w) - len(n)) < 3 and edits(w, n) <= 2}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misspelt_city_matches_equal_brute_force(spark, data_root, scale):
    folder = str(data_root / scale)
    con = duck(folder)
    cities = con.sql(with_ctes(CITIES_CTE) + " SELECT DISTINCT state, city FROM c").fetchall()
    sites = con.sql("""
        SELECT string_split(iso_region, '-')[2] AS region, municipality, count(*), count(DISTINCT iata_code) FROM airport_codes
        WHERE len(string_split(iso_region, '-')) > 1 AND municipality IS NOT NULL GROUP BY ALL""").fetchall()
    known, by_state = set(cities), {}
    for state, city in cities:
        by_state.setdefault(state, []).append(city)
    want = {
        (region, m, city, edits(m, city), *n) for region, m, *n in sites if (region, m) not in known
        for city in by_state.get(region, []) if abs(len(m) - len(city)) < 3 and edits(m, city) <= 2
    }
    found = places.misspelt_city_matches(spark, folder)
    assert found.dtypes == [("region", "string"), ("municipality", "string"), ("city", "string"), ("edits", "int"), ("n_sites", "bigint"), ("n_port_codes", "bigint")]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and want
