"""Property tests: rounding, WKT round trips, funnel and report laws, partition independence."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashgrid.functions.geometry import geometry_type, parse_wkt, to_wkt
from crashgrid.functions.numeric import half_up_ratio
from crashgrid.operators import cleaning
from crashgrid.plans import layers as L


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=20),
       st.integers(0, 6))
def test_half_up_ratio_matches_decimal(spark, pairs, places):
    pairs = [(min(n, d * 3), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), places)).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((Decimal(n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


coords = st.integers(-2000, 2000).map(lambda v: v / 16)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.lists(st.tuples(coords, coords), min_size=3, max_size=6), min_size=1, max_size=3),
                min_size=1, max_size=3))
def test_wkt_round_trip(spark, parts):
    rings = [[r + [r[0]] for r in p] for p in parts]

    def ring(r):
        return "(" + ", ".join(f"{x} {y}" for x, y in r) + ")"

    body = ["(" + ", ".join(ring(r) for r in p) + ")" for p in rings]
    wkt = "MULTIPOLYGON (" + ", ".join(body) + ")" if len(body) > 1 else "POLYGON " + body[0]
    df = spark.createDataFrame([(wkt,)], "wkt string").select(
        parse_wkt(F.col("wkt")).alias("p"), geometry_type(F.col("wkt")).alias("t"))
    row = df.select("p", to_wkt(F.col("p"), F.col("t")).alias("w")).first()
    assert [[[(v.x, v.y) for v in r] for r in p] for p in row.p] == [[[(float(x), float(y)) for x, y in r] for r in p]
                                                                       for p in rings]
    again = spark.createDataFrame([(row.w,)], "wkt string").select(parse_wkt(F.col("wkt")).alias("p")).first().p
    assert again == row.p


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    typed = L.typed_layer(spark, small_dir)
    a = sorted(cleaning.cleaning_summary(typed).collect()[0].asDict().items(), key=str)
    b = sorted(cleaning.cleaning_summary(typed.repartition(7)).collect()[0].asDict().items(), key=str)
    assert a == b
    pts = L.clean_points(spark, small_dir)
    idx = L.county_index(spark, small_dir)
    from crashgrid.operators.spatial import pair_regions

    one = pair_regions(pts, idx, "geoid").select("ID", "geoid")
    many = pair_regions(pts.repartition(5), idx, "geoid").select("ID", "geoid")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
