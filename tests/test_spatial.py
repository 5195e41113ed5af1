"""Point-in-polygon join against an exact brute-force oracle."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashgrid.operators.spatial import match_regions, region_index

# Closed-form shapes on a 4-degree grid: square, slanted edge, concave, hole, two parts.
SHAPES = {
    "square": "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))",
    "slanted": "POLYGON ((0 0, 4 0, 0 4, 0 0))",
    "concave": "POLYGON ((0 0, 4 0, 4 2, 2 2, 2 4, 0 4, 0 0))",
    "hole": "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))",
    "two_parts": "MULTIPOLYGON (((0 0, 1 0, 1 4, 0 4, 0 0)), ((2 0, 4 0, 4 4, 2 4, 2 0)))",
}


def shifted(wkt: str, dx: float, dy: float) -> str:
    import re

    def repl(m):
        x, y = float(m.group(1)), float(m.group(2))
        return f"{x + dx:g} {y + dy:g}"

    return re.sub(r"(-?[0-9.]+) (-?[0-9.]+)", repl, wkt)


def rings_of(wkt: str):
    import re

    return [
        [tuple(Fraction(c) for c in v.split()) for v in r.split(",")]
        for r in re.findall(r"\(([^()]+)\)", wkt)
    ]


def strictly_inside(px, py, rings) -> bool:
    px, py = Fraction(px), Fraction(py)
    inside = False
    for ring in rings:
        pts = [tuple(map(Fraction, (x, y))) for x, y in ring]
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return False
            if (ay > py) != (by > py):
                xc = ax + (py - ay) * (bx - ax) / (by - ay)
                if xc > px:
                    inside = not inside
    return inside


def _polygons():
    rows = []
    for n, (name, wkt) in enumerate(SHAPES.items()):
        rows.append((name, shifted(wkt, -110 + 4 * n, 26)))
    # Two overlapping squares, to check that a point may match both.
    rows.append(("overlap_a", "POLYGON ((-80 26, -77 26, -77 29, -80 29, -80 26))"))
    rows.append(("overlap_b", "POLYGON ((-78 27, -75 27, -75 30, -78 30, -78 27))"))
    # Same square with clockwise ring and a different start vertex.
    rows.append(("square_cw", "POLYGON ((-70 30, -70 26, -74 26, -74 30, -70 30))"))
    return rows


def _points(seed=7, n=1500):
    rnd = random.Random(seed)
    pts = []
    for k in range(n):
        # Multiples of 1/8 hit vertices, edges and grid lines often.
        x = -111 + rnd.randrange(0, 8 * 42) / 8
        y = 25 + rnd.randrange(0, 8 * 6) / 8
        pts.append((f"p{k}", x, y))
    pts.append(("null_x", None, 27.0))
    pts.append(("null_y", -109.5, None))
    return pts


@pytest.mark.parametrize("cell_size", [0.1, 0.25, 1.0, 3.0])
def test_matches_brute_force(spark, cell_size):
    polys = _polygons()
    pts = _points()
    pdf = spark.createDataFrame(polys, "key string, wkt string")
    points = spark.createDataFrame(pts, "ID string, Start_Lng double, Start_Lat double")
    index = region_index(pdf, "key", cell_size=cell_size)
    got = {
        r["ID"]: sorted(r["matches"])
        for r in match_regions(points, index).collect()
    }
    rings = {k: rings_of(w) for k, w in polys}
    for pid, x, y in pts:
        want = [] if x is None or y is None else sorted(k for k, r in rings.items() if strictly_inside(x, y, r))
        assert got[pid] == want, (pid, x, y, cell_size)
    index.release()


def test_shuffle_join_path_matches_broadcast(spark):
    polys = spark.createDataFrame(_polygons(), "key string, wkt string")
    points = spark.createDataFrame(_points(seed=3, n=500), "ID string, Start_Lng double, Start_Lat double")
    index = region_index(polys, "key", cell_size=0.5)
    a = match_regions(points, index).select("ID", F.array_sort("matches").alias("m"))
    b = match_regions(points, index, broadcast_limit=-1).select("ID", F.array_sort("matches").alias("m"))
    assert sorted(a.collect()) == sorted(b.collect())
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    index.release()


def test_edge_rows(spark):
    polys = spark.createDataFrame(_polygons(), "key string, wkt string")
    index = region_index(polys, "key", cell_size=0.1)
    # square spans x -110..-106, y 26..30; hole shape at -98..-94 with hole -97..-95, 27..29
    cases = [
        ("edge", -110.0, 27.0, []),
        ("vertex", -106.0, 30.0, []),
        ("inside", -108.0, 28.0, ["square"]),
        ("level_with_vertex", -108.0, 26.0 + 0.0, []),
        ("in_hole", -96.0, 28.0, []),
        ("hole_ring", -96.0, 26.5, ["hole"]),
        ("two", -77.5, 28.0, ["overlap_a", "overlap_b"]),
        ("cw", -72.0, 28.0, ["square_cw"]),
    ]
    pts = spark.createDataFrame([(a, b, c) for a, b, c, _ in cases], "ID string, Start_Lng double, Start_Lat double")
    got = {r["ID"]: sorted(r["matches"]) for r in match_regions(pts, index).collect()}
    for name, _, _, want in cases:
        assert got[name] == sorted(want), name
    index.release()


def test_far_apart_parts_enumerate_only_their_boxes(spark):
    from crashgrid.operators.spatial import build_index

    wkt = "MULTIPOLYGON (((-179.5 50, -179 50, -179 51, -179.5 51, -179.5 50)), ((179 50, 179.5 50, 179.5 51, 179 51, 179 50)))"
    polys = spark.createDataFrame([("far", wkt)], "key string, wkt string")
    cells = build_index(polys, "key", cell_size=0.1)
    assert cells.count() < 200
    index = region_index(polys, "key", cell_size=0.1)
    pts = spark.createDataFrame([("w", -179.25, 50.5), ("e", 179.25, 50.5), ("mid", 0.0, 50.5)],
                                "ID string, Start_Lng double, Start_Lat double")
    got = {r.ID: r.matches for r in match_regions(pts, index).collect()}
    assert got == {"w": ["far"], "e": ["far"], "mid": []}


def test_automatic_cell_size_follows_detail(spark):
    from crashgrid.operators.spatial import CELL_SIZE_LADDER, choose_cell_size, polygon_edges

    coarse = spark.createDataFrame([("a", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))")], "key string, wkt string")
    assert choose_cell_size(polygon_edges(coarse, "key")) == CELL_SIZE_LADDER[-1]
    ring = ", ".join(f"{x / 100} 0" for x in range(0, 101)) + ", 1 1, 0 1, 0 0"
    fine = spark.createDataFrame([("b", f"POLYGON (({ring}))")], "key string, wkt string")
    assert choose_cell_size(polygon_edges(fine, "key")) == 0.02


def test_hot_cell_is_split_on_the_shuffle_path(spark):
    polys = spark.createDataFrame(_polygons(), "key string, wkt string")
    index = region_index(polys, "key", cell_size=0.5)
    rnd = random.Random(11)
    # a third of all points fall in one cell inside the square shape
    hot = [(f"h{i}", -108.25 + rnd.random() * 0.2, 28.25 + rnd.random() * 0.2) for i in range(20000)]
    rest = [(f"r{i}", -111 + rnd.random() * 42, 25 + rnd.random() * 6) for i in range(40000)]
    points = spark.createDataFrame(hot + rest, "ID string, Start_Lng double, Start_Lat double").repartition(8)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        shuffled = match_regions(points, index, broadcast_limit=-1).select("ID", F.array_sort("matches").alias("m"))
        got = shuffled.collect()
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = match_regions(points, index).select("ID", F.array_sort("matches").alias("m")).collect()
    assert sorted(got) == sorted(want)
    assert sum(1 for r in got if r.ID.startswith("h") and r.m == ["square"]) == 20000
    assert "skew=true" in plan
    index.release()


lattice = st.integers(-40, 40).map(lambda v: v / 8)


@settings(max_examples=12, deadline=None)
@given(
    polys=st.lists(st.lists(st.tuples(lattice, lattice), min_size=3, max_size=9), min_size=1, max_size=3),
    extra=st.lists(st.tuples(lattice, lattice), min_size=5, max_size=40),
    cell=st.sampled_from([0.125, 0.25, 0.5, 1.0, 3.0]),
)
def test_random_lattice_polygons_match_exact_oracle(spark, polys, extra, cell):
    rows, rings = [], {}
    for k, verts in enumerate(polys):
        ring = verts + [verts[0]]
        wkt = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in ring) + "))"
        rows.append((f"p{k}", wkt))
        rings[f"p{k}"] = [ring]
    # vertices and edge midpoints are the hardest cases; add them to the random points
    pts = list(extra)
    for verts in polys:
        ring = verts + [verts[0]]
        pts += ring + [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in zip(ring, ring[1:])]
    index = region_index(spark.createDataFrame(rows, "key string, wkt string"), "key", cell_size=cell)
    got = {
        r.ID: sorted(r.matches)
        for r in match_regions(
            spark.createDataFrame([(f"q{i}", x, y) for i, (x, y) in enumerate(pts)],
                                  "ID string, Start_Lng double, Start_Lat double"), index).collect()
    }
    for i, (x, y) in enumerate(pts):
        want = sorted(k for k, r in rings.items() if strictly_inside(x, y, r))
        assert got[f"q{i}"] == want, (x, y, cell, rows)
    index.release()
