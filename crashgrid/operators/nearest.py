"""The nearest region of points that lie in none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.operators.regions import bounded_broadcast
from crashgrid.operators.spatial import edge_cells, polygon_edges
from crashgrid.sources.checkpoints import materialise

KM_PER_DEGREE = 111.195
#: Regions that are this much further away than the nearest one count as equally near.
TIE_KM = 1e-6
CELL = 0.1
#: Each level of cells is this many times as wide as the one below; the top one holds the globe.
STEP = 4
LEVELS = 7
#: Added to cell numbers so that all of them are positive and share one cell of the top level.
SHIFT = 4096
MOST_EDGES = 2_000_000


def _to_segment(x: Column, y: Column, squeeze: Column) -> Column:
    """Degrees from a point to the edge ``e`` in a plane around the point."""
    ax, ay, bx, by = (F.col("e.ax") - x) * squeeze, F.col("e.ay") - y, (F.col("e.bx") - x) * squeeze, F.col("e.by") - y
    dx, dy = bx - ax, by - ay
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
    return F.hypot(ax + along * dx, ay + along * dy)


def nearest_regions(points: DataFrame, regions: DataFrame, key: str = "geoid", wkt: str = "wkt", x: str = "Start_Lng", y: str = "Start_Lat") -> DataFrame:
    """Every row of ``points`` with ``key``, its nearest region, and ``distance_km`` to that boundary.

    Longitudes shrink with the cosine of the point's latitude. Of equally near regions the
    smallest key is taken. Points without coordinates are left out, and so are all without regions.

    A point starts at the one cell that holds the globe and goes down through smaller cells
    that a boundary touches, keeping those that can hold the nearest edge: a cell further
    away than the far corner of another can't. So a point meets a few dozen cells and edges,
    however far it is from any region. Cells and edges follow the boundaries, not the points,
    and are broadcast while they are few; places with several points are searched once.
    """
    regions = regions.select(F.col(key).cast("string").alias("region"), F.col(wkt).alias("wkt")).dropDuplicates(["region"])
    edges = edge_cells(polygon_edges(regions, "region"), "region", CELL)
    edges = materialise(edges.select("region", F.struct("ax", "ay", "bx", "by").alias("e"), (F.col("_ci") + SHIFT).alias("ci"), (F.col("_cj") + SHIFT).alias("cj")))

    px, py, squeeze = F.col("px"), F.col("py"), F.col("squeeze")
    place = Window.partitionBy("px", "py")
    found = points.select(F.col(x).alias("px"), F.col(y).alias("py")).where("px is not null and py is not null").distinct()
    found = found.select("px", "py", F.cos(F.radians("py")).alias("squeeze"), F.lit(0).cast("long").alias("ci"), F.lit(0).cast("long").alias("cj"))
    for level in reversed(range(LEVELS)):
        cells = edges.select(*(F.floor(F.col(c) / STEP**level).alias(f"next_{c}") for c in ("ci", "cj"))).distinct()
        cells = cells.select("*", F.floor(F.col("next_ci") / STEP).alias("ci"), F.floor(F.col("next_cj") / STEP).alias("cj"))
        found = found.join(bounded_broadcast(cells, MOST_EDGES), ["ci", "cj"]).select("px", "py", "squeeze", F.col("next_ci").alias("ci"), F.col("next_cj").alias("cj"))
        if level > 3:
            continue  # at most four cells of these levels hold the globe
        size = CELL * STEP**level
        west, south = F.col("ci") * size - SHIFT * CELL, F.col("cj") * size - SHIFT * CELL
        closest = F.hypot(F.greatest(west - px, px - west - size, F.lit(0.0)) * squeeze, F.greatest(south - py, py - south - size, F.lit(0.0)))
        furthest = F.hypot(F.greatest(F.abs(west - px), F.abs(px - west - size)) * squeeze, F.greatest(F.abs(south - py), F.abs(py - south - size)))
        found = found.withColumn("within", F.min(furthest).over(place)).where(closest <= F.col("within") + 1e-6).drop("within")

    km = _to_segment(px, py, squeeze) * KM_PER_DEGREE
    near = found.join(bounded_broadcast(edges, MOST_EDGES), ["ci", "cj"]).groupBy("px", "py", "region").agg(F.min(km).alias("km"))
    near = near.withColumn("least", F.min("km").over(place)).where(F.col("km") <= F.col("least") + TIE_KM)
    near = near.groupBy("px", "py").agg(F.min("region").alias(key), F.min("km").alias("km"))
    near = near.select("px", "py", key, F.when(F.col("km") < TIE_KM, 0.0).otherwise(F.col("km")).alias("distance_km"))
    return points.join(near, (F.col(x) == px) & (F.col(y) == py)).drop("px", "py")
