"""Display simplification of region boundaries (Douglas-Peucker per ring).

Each region is simplified in place, without a shuffle: an Arrow-batched pandas UDF chooses
the vertices that every ring keeps, and Spark picks them from the parsed boundary.
Each ring keeps its first vertex and stays closed; a ring that would collapse below four
vertices is kept whole. Output is for display only: simplified rings may self-intersect, so
the containment join always uses the original boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.geometry import geometry_type, parse_wkt, to_wkt
from crashgrid.schema import SIMPLIFY_TOLERANCE


def _segment_distance(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    if den == 0.0:
        return np.hypot(px - ax, py - ay)
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / den, 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def douglas_peucker(xs: np.ndarray, ys: np.ndarray, tol: float) -> np.ndarray:
    """Indices of the vertices kept; every dropped vertex is within ``tol`` of its span."""
    n = len(xs)
    if n <= 4:
        return np.arange(n)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b <= a + 1:
            continue
        d = _segment_distance(xs[a + 1:b], ys[a + 1:b], xs[a], ys[a], xs[b], ys[b])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = a + 1 + k
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    idx = np.flatnonzero(keep)
    return idx if len(idx) >= 4 else np.arange(n)


def _kept_udf(tol: float):
    @F.pandas_udf("array<array<array<int>>>")
    def kept(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([
            [[douglas_peucker(np.asarray(x, float), np.asarray(y, float), tol).astype(np.int32) for x, y in zip(px, py)]
             for px, py in zip(rx, ry)]
            for rx, ry in zip(xs, ys)
        ])

    return kept


def simplify(regions: DataFrame, key: str = "geoid", wkt: str = "wkt",
             tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """``key, wkt`` with every ring simplified to ``tolerance``; type, parts and rings kept."""
    parsed = regions.select(key, geometry_type(F.col(wkt)).alias("_type"), parse_wkt(F.col(wkt)).alias("_parts"))

    def axis(name: str):
        return F.transform("_parts", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: v[name])))

    kept = parsed.withColumn("_kept", _kept_udf(tolerance)(axis("x"), axis("y")))
    geom = F.transform("_parts", lambda part, p: F.transform(
        part, lambda ring, r: F.transform(F.col("_kept")[p][r], lambda i: ring[i])))
    return kept.withColumn("parts", geom).select(key, to_wkt(F.col("parts"), F.col("_type")).alias(wkt), "parts", "_type")
