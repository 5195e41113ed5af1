"""Display simplification keeps rings, first vertices and the tolerance."""

from __future__ import annotations

import os
import re

import numpy as np

from crashgrid.operators.simplify import simplify


def _rings(wkt):
    return [np.array([[float(t) for t in v.split()] for v in r.split(",")]) for r in re.findall(r"\(([^()]+)\)", wkt)]


def _seg_dist(p, a, b):
    d = b - a
    den = float(d @ d)
    if den == 0:
        return float(np.hypot(*(p - a)))
    t = min(1.0, max(0.0, float((p - a) @ d) / den))
    return float(np.hypot(*(p - (a + t * d))))


def test_simplified_rings_are_valid_subsequences(spark, small_dir):
    counties = spark.read.parquet(os.path.join(small_dir, "county_shapes.parquet"))
    src = {r.STATEFP + r.COUNTYFP: r.wkt for r in counties.collect()}
    out = simplify(counties.selectExpr("STATEFP || COUNTYFP AS geoid", "wkt")).collect()
    assert len(out) == len(src)
    for row in out:
        before, after = _rings(src[row.geoid]), _rings(row.wkt)
        assert row.wkt.split(" ")[0] == src[row.geoid].strip().split(" ")[0].upper()
        assert len(before) == len(after)
        for rb, ra in zip(before, after):
            assert len(ra) >= 4 and (ra[0] == rb[0]).all() and (ra[-1] == ra[0]).all()
            # subsequence: walk the original ring
            pos = []
            j = 0
            for v in ra:
                while j < len(rb) and not (rb[j] == v).all():
                    j += 1
                assert j < len(rb)
                pos.append(j)
                j += 1
            for a, b in zip(pos, pos[1:]):
                for k in range(a + 1, b):
                    assert _seg_dist(rb[k], rb[a], rb[b]) <= 0.01 + 1e-12
