"""Factor association, hot spots and follow-on incidents equal plain computations of their definitions."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from crashgrid.operators.associations import factor_association
from crashgrid.operators.followups import follow_on_pairs
from crashgrid.operators.hotspots import hot_spots, region_neighbours


def test_association_equals_the_textbook_formula(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c", None]), "same", None, rnd.choice([1, 2, 2, 3])) for _ in range(400)]
    data = spark.createDataFrame(rows, "f string, constant string, missing string, Severity int")
    got = {r.factor: r for r in factor_association(data, ["f", "constant", "missing"]).collect()}
    used = [(f, s) for f, _, _, s in rows if f]
    chi2 = 0.0
    for f in "abc":
        for s in (1, 2, 3):
            expected = sum(x == f for x, _ in used) * sum(y == s for _, y in used) / len(used)
            chi2 += (used.count((f, s)) - expected) ** 2 / expected
    assert (got["f"].n, got["f"].n_values) == (len(used), 3)
    assert got["f"].chi2 == pytest.approx(chi2) and got["f"].cramers_v == pytest.approx(math.sqrt(chi2 / len(used) / 2))
    assert tuple(got["constant"])[1:] == (400, 1, None, None)
    assert tuple(got["missing"])[1:] == (0, 0, None, None)


def square(x: int, y: int) -> str:
    return f"POLYGON (({x} {y}, {x + 1} {y}, {x + 1} {y + 1}, {x} {y + 1}, {x} {y}))"


def test_hot_spots_on_a_grid(spark):
    """Squares touch along edges, not at corners; the unrated one is nobody's neighbour."""
    rates = {(x, y): 0.9 if x < 2 and y < 2 else 0.1 + (x + y) / 100 for x in range(6) for y in range(6)} | {(5, 5): None}
    shapes = spark.createDataFrame([(f"{x}{y}", square(x, y)) for x, y in rates] * 2, "geoid string, wkt string")
    values = spark.createDataFrame([(f"{x}{y}", r) for (x, y), r in rates.items()], "geoid string, high_risk_rate double")
    got = {r.geoid: r for r in hot_spots(values, region_neighbours(shapes)).collect()}
    rated = {k: r for k, r in rates.items() if r is not None}
    n, mean = len(rated), sum(rated.values()) / len(rated)
    s = math.sqrt(sum((r - mean) ** 2 for r in rated.values()) / n)
    assert len(got) == n
    for (x, y), own in rated.items():
        near = [rated[k] for k in ((x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)) if k in rated]
        w, row = len(near) + 1, got[f"{x}{y}"]
        local = (own + sum(near)) / w
        z = w * (local - mean) / (s * math.sqrt((n * w - w * w) / (n - 1)))
        assert row.n_neighbours == len(near)
        assert (row.local_rate, row.z_score) == (pytest.approx(local), pytest.approx(z))
        assert row.hot_spot == ("hot" if z >= 1.96 else "cold" if z <= -1.96 else "none")
    assert got["00"].hot_spot == "hot"


def test_equal_rates_have_no_score(spark):
    shapes = spark.createDataFrame([("a", square(0, 0)), ("b", square(1, 0)), ("c", square(9, 9))], "geoid string, wkt string")
    values = spark.createDataFrame([(k, 0.3) for k in "abc"], "geoid string, high_risk_rate double")
    assert {(r.z_score, r.hot_spot) for r in hot_spots(values, region_neighbours(shapes)).collect()} == {(None, "none")}


def kilometres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


@pytest.mark.parametrize("place", [(33.0, -84.0), (70.9, -179.98), (0.0, -65.1)])
def test_follow_on_pairs_equal_all_pairs(spark, place):
    rnd, start = random.Random(7), datetime.datetime(2021, 3, 14, 0, 30)
    rows = []
    for i in range(250):
        begin = start + datetime.timedelta(seconds=rnd.randrange(100_000), microseconds=rnd.choice([0, 1, 999_999]))
        lng = place[1] + rnd.uniform(-0.2, 0.2)
        rows.append((f"A{i % 230}", begin, begin + datetime.timedelta(minutes=rnd.choice([0, 30, 300, 1440])), place[0] + rnd.uniform(-0.1, 0.1), lng + 360 if lng < -180 else lng))
    rows += rows[:20]
    expected: dict[tuple, tuple] = {}
    for a in rows:
        for b in rows:
            km = kilometres(a[3:], b[3:])
            if a[0] != b[0] and a[1] < b[1] <= a[2] and km <= 5:
                minutes = (b[1] - a[1]) / datetime.timedelta(minutes=1)
                old = expected.get((a[0], b[0]), (minutes, km))
                expected[a[0], b[0]] = (min(old[0], minutes), min(old[1], km))
    data = spark.createDataFrame(rows, "ID string, Start_Time timestamp_ntz, End_Time timestamp_ntz, Start_Lat double, Start_Lng double")
    got = follow_on_pairs(data).collect()
    assert len(expected) > 100 and {(r.primary_id, r.secondary_id) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        assert (r.minutes_after, r.distance_km) == pytest.approx(expected[r.primary_id, r.secondary_id])
    assert follow_on_pairs(data.where(F.lit(False))).count() == 0
