"""Strict point-in-polygon join on a uniform grid, with no spatial library.

Index (built once per polygon table, bounded by the geometry, not by the points):

* Every polygon edge is registered in each grid cell whose closed square it touches; cells
  are ``cell_size`` degrees and a point belongs to cell ``(floor(x / s), floor(y / s))``.
* For every cell in a polygon's bounding box, the parity of an eastward ray from the cell's
  south-west corner is counted against the edges crossing that latitude line.
* A cell that no edge touches is uniformly inside or outside; inside cells are kept as
  *full* cells with no edges. A *boundary* cell keeps only the edges touching it.
* All candidates of one cell are folded into one row, so the index has a unique key.

Probe (per point, JVM-side higher-order functions): a point joins the single row of its
cell. For a full candidate it matches outright. For a boundary candidate it matches when it
lies on none of the cell's edges and the corner parity, flipped by every edge crossing the
path from the corner to the point (west along the point's latitude, then south along the
cell's west side), is odd. The path stays inside the cell, so only the cell's own edges can
cross it. Ties are broken by the symbolic shift ``(x + e, y + e^2)``: a point exactly on a
vertex, edge or grid line is handled exactly, and an edge or vertex on the boundary never
matches. The rule is even-odd over all rings and parts, so holes and islands need no special
case, and the result does not depend on ring direction, vertex start or cell size.

Scale: the index holds each edge a few times plus one row per full cell, so its size follows
the boundaries, never the points (589 detailed counties at 0.1 degree: 132k cells, 282k
edge copies, about 18 MB; 1.4% of points land in a cell a boundary touches). The cell
size adapts to the boundaries' detail unless given. When its measured size is under the broadcast limit it is
broadcast and the points never shuffle; otherwise both sides shuffle on the cell key and
adaptive execution splits crowded cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.geometry import parse_wkt, ring_edges
from crashgrid.sources.checkpoints import materialise

# "auto" sizes cells from the boundaries' own detail (see choose_cell_size).
DEFAULT_CELL_SIZE = "auto"
# Cell sizes the automatic choice snaps to, in degrees.
CELL_SIZE_LADDER = (0.02, 0.025, 0.05, 0.1, 0.2, 0.25, 0.5, 1.0)
# Largest measured index that is broadcast. The point side of this join is the large one
# (every incident), so shipping a geometry-bounded index of a few hundred MB to every
# executor once costs far less than shuffling all points by cell. A session can lower or
# raise it with this setting.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
BROADCAST_LIMIT_CONF = "spark.crashgrid.spatial.broadcastLimitBytes"
_EPS = 1e-9
# Rough serialized bytes per index entry, used to size the broadcast.
_BYTES_PER_EDGE = 40
_BYTES_PER_CANDIDATE = 48


def polygon_edges(polys: DataFrame, key: str, wkt: str = "wkt") -> DataFrame:
    """One row per non-degenerate edge: ``key, part, ax, ay, bx, by``."""
    parts = polys.select(F.col(key), F.posexplode(parse_wkt(F.col(wkt))).alias("part", "rings"))
    rings = parts.select(key, "part", F.explode("rings").alias("ring"))
    edges = rings.select(key, "part", F.explode(ring_edges(F.col("ring"))).alias("e"))
    return edges.select(key, "part", "e.ax", "e.ay", "e.bx", "e.by").filter(
        (F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by"))
    )


def _cell(v: Column, s: float) -> Column:
    return F.floor(v / F.lit(s))


def _x_at(y: Column) -> Column:
    return F.col("ax") + (y - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))


def edge_cells(edges: DataFrame, key: str, s: float) -> DataFrame:
    """Cells whose closed square (widened by a tiny margin) each edge touches."""
    ylo = F.least("ay", "by")
    yhi = F.greatest("ay", "by")
    bands = edges.withColumn(
        "_cj", F.explode(F.sequence(_cell(ylo - _EPS, s), _cell(yhi + _EPS, s)))
    )
    band_lo = F.greatest(ylo, F.col("_cj") * F.lit(s) - _EPS)
    band_hi = F.least(yhi, (F.col("_cj") + 1) * F.lit(s) + _EPS)
    flat = F.col("ay") == F.col("by")
    x0 = F.when(flat, F.least("ax", "bx")).otherwise(F.least(_x_at(band_lo), _x_at(band_hi)))
    x1 = F.when(flat, F.greatest("ax", "bx")).otherwise(F.greatest(_x_at(band_lo), _x_at(band_hi)))
    return bands.withColumn(
        "_ci", F.explode(F.sequence(_cell(x0 - _EPS, s), _cell(x1 + _EPS, s)))
    )


def _orient(qx: Column, qy: Column) -> Column:
    """Twice the signed area of (a, b, q): positive when q is left of a -> b."""
    return (F.col("bx") - F.col("ax")) * (qy - F.col("ay")) - (F.col("by") - F.col("ay")) * (qx - F.col("ax"))


def _corner_parity(edges: DataFrame, key: str, s: float) -> DataFrame:
    """Ray-cast parity of the south-west corner of every cell in a part's bounding box.

    Boxes are taken per part, so a region with parts far apart (for example on both sides
    of the antimeridian) does not enumerate the empty cells between them; the parity still
    counts the edges of all parts.
    """
    bbox = edges.groupBy(key, "part").agg(
        F.min(F.least("ax", "bx")).alias("xmin"), F.max(F.greatest("ax", "bx")).alias("xmax"),
        F.min(F.least("ay", "by")).alias("ymin"), F.max(F.greatest("ay", "by")).alias("ymax"),
    )
    cells = (
        bbox.withColumn("_ci", F.explode(F.sequence(_cell(F.col("xmin") - 2 * _EPS, s),
                                                    _cell(F.col("xmax") + 2 * _EPS, s))))
        .withColumn("_cj", F.explode(F.sequence(_cell(F.col("ymin") - 2 * _EPS, s),
                                                _cell(F.col("ymax") + 2 * _EPS, s))))
        .select(key, "_ci", "_cj")
        .dropDuplicates([key, "_ci", "_cj"])
    )
    ylo = F.least("ay", "by")
    yhi = F.greatest("ay", "by")
    lines = (
        edges.withColumn("_cj", F.explode(F.sequence(_cell(ylo, s) - 1, _cell(yhi, s) + 1)))
        .withColumn("_ly", F.col("_cj") * F.lit(s))
        .filter((F.col("ay") > F.col("_ly")) != (F.col("by") > F.col("_ly")))
        .select(key, "_cj", "ax", "ay", "bx", "by", "_ly")
    )
    x0 = F.col("_ci") * F.lit(s)
    crosses = (_orient(x0, F.col("_ly")) * (F.col("by") - F.col("ay"))) > 0
    return (
        cells.join(lines, [key, "_cj"], "left")
        .groupBy(key, "_ci", "_cj")
        .agg((F.sum(F.when(crosses, 1).otherwise(0)) % 2).cast("int").alias("corner_in"))
    )


def build_index(polys: DataFrame, key: str, wkt: str = "wkt",
                cell_size: float = 0.1, edges: DataFrame | None = None) -> DataFrame:
    """Grid index of a polygon table: one row per cell with all its candidate polygons.

    Columns: ``_ci, _cj`` (cell), ``_x0, _y0`` (south-west corner) and ``_cands``, an array of
    ``struct<key, corner_in, edges>`` where null ``edges`` marks a full cell. ``edges`` may
    pass an already computed :func:`polygon_edges` table of ``polys``.
    """
    s = float(cell_size)
    if edges is None:
        polys = polys.select(F.col(key).cast("string").alias(key), wkt).dropDuplicates([key])
        edges = polygon_edges(polys, key, wkt)
    boundary = (
        edge_cells(edges, key, s)
        .groupBy(key, "_ci", "_cj")
        .agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"))
    )
    corners = _corner_parity(edges, key, s)
    per_poly = (
        corners.join(boundary, [key, "_ci", "_cj"], "full")
        .withColumn("corner_in", F.coalesce(F.col("corner_in"), F.lit(0)))
        .filter(F.col("edges").isNotNull() | (F.col("corner_in") == 1))
    )
    return (
        per_poly.groupBy("_ci", "_cj")
        .agg(F.collect_list(F.struct(F.col(key).alias("key"), "corner_in", "edges")).alias("_cands"))
        .select(
            "_ci", "_cj",
            (F.col("_ci") * F.lit(s)).alias("_x0"),
            (F.col("_cj") * F.lit(s)).alias("_y0"),
            "_cands",
        )
    )


# Edge tests in SQL; e is an edge struct, (_px, _py) the point, (_x0, _y0) the cell corner.
_ON_EDGE = (
    "((e.bx - e.ax) * (_py - e.ay) - (e.by - e.ay) * (_px - e.ax)) = 0"
    " AND _px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)"
    " AND _py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)"
)
_EAST_OF = "(((e.bx - e.ax) * (_py - e.ay) - (e.by - e.ay) * ({qx} - e.ax)) * (e.by - e.ay) > 0)"
_H_CROSS = (
    "((e.ay > _py) != (e.by > _py)) AND ("
    + _EAST_OF.format(qx="_px") + " != " + _EAST_OF.format(qx="_x0") + ")"
)
_XL = "IF(e.ax < e.bx, e.ax, e.bx)"
_YL = "IF(e.ax < e.bx, e.ay, e.by)"
_XH = "IF(e.ax < e.bx, e.bx, e.ax)"
_YH = "IF(e.ax < e.bx, e.by, e.ay)"
_D = f"(({_YL} - {{h}}) * ({_XH} - {_XL}) + (_x0 - {_XL}) * ({_YH} - {_YL}))"
_ABOVE = f"({_D} > 0 OR ({_D} = 0 AND {_YH} > {_YL}))"
_V_CROSS = (
    "((e.ax > _x0) != (e.bx > _x0)) AND ("
    + _ABOVE.format(h="_y0") + " != " + _ABOVE.format(h="_py") + ")"
)
_CONTAINS = (
    "c.edges IS NULL OR (NOT exists(c.edges, e -> " + _ON_EDGE + ") AND "
    "((c.corner_in + aggregate(c.edges, 0, (acc, e) -> acc + "
    "IF(" + _H_CROSS + ", 1, 0) + IF(" + _V_CROSS + ", 1, 0))) % 2) = 1)"
)
MATCHES_SQL = "transform(filter(_cands, c -> " + _CONTAINS + "), c -> c.key)"


@dataclass
class RegionIndex:
    """A built, materialised grid index with its measured size."""

    cells: DataFrame
    cell_size: float
    n_cells: int
    n_edges: int

    @property
    def estimated_bytes(self) -> int:
        return self.n_cells * _BYTES_PER_CANDIDATE + self.n_edges * _BYTES_PER_EDGE

    def release(self) -> None:
        if self.cells.storageLevel != StorageLevel.NONE:
            self.cells.unpersist()


def choose_cell_size(edges: DataFrame) -> float:
    """Cell size from boundary detail: twice the median edge length, snapped down to
    :data:`CELL_SIZE_LADDER`.

    Cells a couple of edges wide keep the per-point test to a few edges while most points
    fall in cells no boundary touches. The size doesn't depend on how many regions there are.
    """
    length = F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)
    median = edges.agg(F.percentile_approx(length, 0.5, 10000).alias("m")).first()["m"]
    target = 2 * (median or CELL_SIZE_LADDER[-1])
    return max([c for c in CELL_SIZE_LADDER if c <= target], default=CELL_SIZE_LADDER[0])


def region_index(polys: DataFrame, key: str, wkt: str = "wkt",
                 cell_size: float | str = DEFAULT_CELL_SIZE) -> RegionIndex:
    """Build, materialise and measure the grid index of ``polys``.

    The edge table feeds three branches of the build (cell registration, bounding boxes and
    latitude-line crossings), so it is parsed once and kept until the index is written.
    """
    polys = polys.select(F.col(key).cast("string").alias(key), wkt).dropDuplicates([key])
    edges = polygon_edges(polys, key, wkt).persist(StorageLevel.MEMORY_AND_DISK)
    if cell_size == "auto":
        cell_size = choose_cell_size(edges)
    cells = materialise(build_index(polys, key, wkt, cell_size, edges=edges))
    edges.unpersist()
    stats = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.aggregate("_cands", F.lit(1).cast("long"),
                          lambda acc, c: acc + F.coalesce(F.size(c["edges"]), F.lit(0)))).alias("m"),
    ).first()
    return RegionIndex(cells, float(cell_size), int(stats["n"] or 0), int(stats["m"] or 0))


def broadcast_limit_of(spark, limit: int | None = None) -> int:
    if limit is not None:
        return int(limit)
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def match_regions(points: DataFrame, index: RegionIndex, x: str = "Start_Lng", y: str = "Start_Lat",
                  out: str = "matches", broadcast_limit: int | None = None) -> DataFrame:
    """Every point row once, with ``out``: the keys of all polygons strictly containing it.

    A point with a null coordinate, outside every cell, or on a boundary gets an empty array.
    The index is broadcast when its measured size is within ``broadcast_limit`` bytes (by
    default the session setting :data:`BROADCAST_LIMIT_CONF`, else 256 MB); otherwise both
    sides are shuffled on the cell key and adaptive skew handling splits crowded cells.
    """
    s = index.cell_size
    pts = points.withColumns(
        {
            "_px": F.col(x).cast("double"),
            "_py": F.col(y).cast("double"),
        }
    ).withColumns({"_ci": _cell(F.col("_px"), s), "_cj": _cell(F.col("_py"), s)})
    cells = index.cells
    if index.estimated_bytes <= broadcast_limit_of(points.sparkSession, broadcast_limit):
        cells = F.broadcast(cells)
    joined = pts.join(cells, ["_ci", "_cj"], "left")
    return joined.withColumn(
        out, F.coalesce(F.expr(MATCHES_SQL), F.array().cast("array<string>"))
    ).drop("_ci", "_cj", "_px", "_py", "_x0", "_y0", "_cands")


def pair_regions(points: DataFrame, index: RegionIndex, key_name: str,
                 x: str = "Start_Lng", y: str = "Start_Lat",
                 broadcast_limit: int | None = None) -> DataFrame:
    """Inner point-in-polygon join: one row per (point row, containing polygon).

    ``explode_outer`` plus a null filter is used instead of ``explode``: for an inner
    explode the optimizer infers a ``size(matches) > 0`` filter and pushes it below the
    projection, which would evaluate the containment test twice per point.
    """
    m = match_regions(points, index, x, y, "_matches", broadcast_limit)
    return (
        m.withColumn(key_name, F.explode_outer("_matches"))
        .filter(F.col(key_name).isNotNull())
        .drop("_matches")
    )
