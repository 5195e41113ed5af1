"""Nearest regions, matched reports, clusters, adjusted rates and filled readings equal plain computations."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from crashgrid.operators.adjusted import level_shifts, odds_ratios, share_shifts, shrunk_rates
from crashgrid.operators import clusters
from crashgrid.operators.clusters import dense_clusters
from crashgrid.operators.gapfill import fill_readings
from crashgrid.operators.nearest import nearest_regions
from crashgrid.streaming.pipelines import open_hours

START = datetime.datetime(2021, 3, 14, 1, 30)


def kilometres(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_nearest_region_equals_all_edges(spark):
    rng, rings = random.Random(2), {}
    for k in range(25):
        x, y, r = rng.uniform(-110, -75), rng.uniform(26, 48), rng.uniform(0.05, 1.5)
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(7))
        rings[f"{k:02}"] = [(round(x + r * math.cos(t), 4), round(y + r * math.sin(t), 4)) for t in turns]
    rings["99"] = rings["00"][::-1]  # the same place once more, drawn the other way round
    points = [(rng.uniform(20, 70), rng.uniform(-179, -66)) for _ in range(150)] + [(p[1], p[0]) for p in rings["03"]] * 2 + [(None, -80.0)]

    def apart(lat, lng, ring):
        least, squeeze = math.inf, math.cos(math.radians(lat))
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
            ax, bx, ay, by = (ax - lng) * squeeze, (bx - lng) * squeeze, ay - lat, by - lat
            dx, dy = bx - ax, by - ay
            t = min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
            least = min(least, math.hypot(ax + t * dx, ay + t * dy) * 111.195)
        return least

    shapes = spark.createDataFrame([(k, "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in [*r, r[0]]) + "))") for k, r in rings.items()], "geoid string, wkt string")
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, Start_Lat double, Start_Lng double")
    got = {r.i: r for r in nearest_regions(table, shapes).collect()}
    assert set(got) == set(range(len(points) - 1))
    for i, p in enumerate(points[:-1]):
        all_km = {k: apart(*p, ring) for k, ring in rings.items()}
        least = min(all_km.values())
        assert got[i].distance_km == pytest.approx(least, abs=2e-6) and got[i].geoid == min(k for k, km in all_km.items() if km <= least + 1e-6)
    assert nearest_regions(table, shapes.limit(0)).count() == 0


def test_clusters_equal_plain_density_clustering(spark):
    rng = random.Random(4)
    rows = [(40 + rng.gauss(0, 0.01), -100 + rng.gauss(0, 0.01)) for _ in range(60)]  # a busy place
    rows += [(41 + 0.02 * i, -99 + 0.03 * i) for i in range(12) for _ in range(5)]  # a road
    rows += [(42 + rng.uniform(0, 0.5), -98 + rng.uniform(0, 0.6)) for _ in range(220)]  # near the limit
    rows = [(round(a, 5), round(b, 5), rng.choice([2, 3])) for a, b in rows] + [(50.0, -90.0, 4)] * 10 + [(50.04, -90.0, 2), (60.0, -90.0, 2)]
    near = [[j for j, b in enumerate(rows) if kilometres(a[:2], b[:2]) <= 5] for a in rows]
    dense = {i for i, n in enumerate(near) if len(n) >= 10}
    expected, seen = set(), set()
    for i in dense:
        if i in seen:
            continue
        group, todo = set(), [i]
        while todo:
            j = todo.pop()
            if j not in group:
                group.add(j)
                todo += [k for k in near[j] if k in dense]
        seen |= group
        around = {k for j in group for k in near[j]}
        share = sum(rows[k][2] >= 3 for k in around)
        expected.add((*min(rows[j][:2] for j in group), len(group), len(around), math.floor(share / len(around) * 10_000 + 0.5) / 10_000))
    got = dense_clusters(spark.createDataFrame(rows, "Start_Lat double, Start_Lng double, Severity int")).collect()
    assert len(expected) > 3 and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_long_chains_are_linked_in_few_rounds(spark, monkeypatch):
    """Ten chains of 300 nodes each, and one node that is linked to itself only."""
    steps = []
    monkeypatch.setattr(clusters, "materialise", lambda df, keep=clusters.materialise: steps.append(1) or keep(df))
    links = spark.range(3000).where("id % 300 != 299").selectExpr("struct(id as x) as a", "struct(id + 1 as x) as b")
    links = links.union(spark.range(1).selectExpr("struct(5000L as x)", "struct(5000L as x)"))
    groups: dict = {}
    for node, cluster in clusters.linked_groups(links).collect():
        groups.setdefault(cluster.x, set()).add(node.x)
    assert sorted(map(sorted, groups.values())) == [list(range(i, i + 300)) for i in range(0, 3000, 300)] + [[5000]]
    assert all(cluster in nodes for cluster, nodes in groups.items()) and len(steps) < 60


def test_clusters_gather_no_rows_on_the_driver(spark):
    rows = spark.range(400).selectExpr("40 + id % 20 / 100D as Start_Lat", "-100 + id / 2000D as Start_Lng", "2 as Severity")
    found = dense_clusters(rows)
    assert found.count() == 1 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_odds_ratios(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xy"), rng.choice([2020, None]), rng.choice([0, 0, 1, None]), 0, None, rng.choice([0, 1, 1])) for _ in range(500)]
    data = spark.createDataFrame(rows, "State string, year int, f int, never int, missing int, high_risk int")
    got = {r.factor: r for r in odds_ratios(data, ["f", "never", "missing"], ["State", "year"]).collect()}
    used = [(s, y, f, h) for s, y, f, _, _, h in rows if f is not None]

    def count(part, f, h):
        return sum(x[2:] == (f, h) for x in part)

    up = down = 0.0
    for stratum in {x[:2] for x in used}:
        part = [x for x in used if x[:2] == stratum]
        up += count(part, 1, 1) * count(part, 0, 0) / len(part)
        down += count(part, 1, 0) * count(part, 0, 1) / len(part)
    crude = count(used, 1, 1) * count(used, 0, 0) / count(used, 1, 0) / count(used, 0, 1)
    assert tuple(got["f"]) == ("f", len(used), pytest.approx(crude), pytest.approx(up / down))
    assert tuple(got["never"]) == ("never", 500, None, None) and tuple(got["missing"]) == ("missing", 0, None, None)


def test_shrunk_rates(spark):
    counts = {"big": (10_000, 2000), "same": (10, 5), "small": (2, 2), "none": (0, 0), "other": (5000, 2500)}
    got = {r.k: r for r in shrunk_rates(spark.createDataFrame([(k, *v) for k, v in counts.items()], "k string, n_accidents long, n_events long")).collect()}
    used = [(n, e / n) for n, e in counts.values() if n]
    total = sum(n for n, _ in used)
    m = sum(n * r for n, r in used) / total
    between = sum(n * (r - m) ** 2 for n, r in used) / total - m * (1 - m) / (total / len(used))
    for k, (n, e) in counts.items():
        assert got[k].raw_rate == (pytest.approx(e / n) if n else None)
        assert got[k].shrunk_rate == pytest.approx(m + (e / n - m) * between / (between + m * (1 - m) / n) if n else m)
    none = shrunk_rates(spark.createDataFrame([("a", 0, 0)], "k string, n_accidents long, n_events long")).first()
    assert (none.raw_rate, none.shrunk_rate) == (None, None)


def test_level_shifts(spark):
    assert level_shifts([100] * 30, [20] * 30) == [] and level_shifts([5], [1]) == []
    assert level_shifts([500] * 30, [100] * 12 + [250] * 8 + [50] * 10) == [12, 20]
    rows = [("a", datetime.date(2020, 1 + m, 1), int(i % 10 < (2 if m < 6 else 7))) for m in range(12) for i in range(200) if m != 8]
    rows += [("b", datetime.date(2020, 1 + m, 1), i % 2) for m in range(12) for i in range(50)]
    got = share_shifts(spark.createDataFrame(rows, "State string, month_start date, high_risk int")).collect()
    assert [tuple(r) for r in got] == [("a", datetime.date(2020, 7, 1), 0.2, 0.7)]


def test_filled_readings(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["K1", "K1", "K2", None]), None if i % 17 == 0 else START + datetime.timedelta(minutes=15 * rng.randrange(400)), rng.choice([None, None, 10.0 + i]), None if i % 5 else 1.0 * i) for i in range(300)]
    data = spark.createDataFrame(rows, "i int, Airport_Code string, Weather_Timestamp timestamp_ntz, a double, b double")
    got = {r.i: r for r in fill_readings(data, ("a", "b")).collect()}
    assert len(got) == 300
    for i, station, at, *values in rows:
        filled = 0
        for name, value, place in zip("ab", values, (3, 4), strict=True):
            if value is None and station and at:
                near = [(abs(r[2] - at), r[place]) for r in rows if r[1] == station and r[2] and r[place] is not None and abs(r[2] - at) <= datetime.timedelta(minutes=120)]
                best = [v for d, v in near if d == min(near)[0]]
                value = sum(best) / len(best) if best else None
                filled += value is not None
            assert got[i][name] == (None if value is None else pytest.approx(value))
        assert got[i].n_filled == filled


def test_hours_at_which_an_incident_is_open(spark):
    def at(*time):
        return datetime.datetime(2021, 3, 14, *time)

    rows = [("a", at(1, 0), at(3, 0)), ("b", at(1, 0, 0, 1), at(1, 59)), ("c", at(1, 30), at(3, 0, 0, 1)), ("d", at(5), at(5))]
    got = open_hours(spark.createDataFrame(rows, "ID string, Start_Time timestamp_ntz, End_Time timestamp_ntz").withColumn("State", F.lit("X"))).collect()
    assert sorted((r.ID, r.hour.hour) for r in got) == [("a", 1), ("a", 2), ("c", 2), ("c", 3)]


def test_a_busy_station_is_searched_in_stretches_of_time(spark):
    """No search runs over all later reports of each report, or over all of a station's reports in one group."""
    rows = spark.range(10).select(F.lit("K1").alias("Airport_Code"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("Weather_Timestamp"), F.when(F.col("id") % 2 == 0, 1.0).alias("a"))
    plan = fill_readings(rows, ("a",))._jdf.queryExecution().analyzed().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and "unboundedfollowing" not in plan.lower() and all("_part" in line.split("], [")[1] for line in windows), plan
