"""WKT polygons as native Spark arrays, parsed and written JVM-side.

A geometry in flight is ``array<array<array<struct<x:double,y:double>>>>``: parts, then
rings, then vertices, longitude first. Parsing uses regular expressions and higher-order
functions, so no Python runs per polygon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One part of a MULTIPOLYGON: "((ring), (ring), ...)".
_PART = r"(\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\))"
# One ring: the text between the innermost parentheses.
_RING = r"\(([^()]+)\)"


def point(lng: Column, lat: Column) -> Column:
    """A point as ``struct<x, y>``, longitude first."""
    return F.struct(lng.cast("double").alias("x"), lat.cast("double").alias("y"))


def geometry_type(wkt: Column) -> Column:
    """``POLYGON`` or ``MULTIPOLYGON`` as written (upper-cased)."""
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def parse_wkt(wkt: Column) -> Column:
    """Parts, rings and vertices of a WKT ``POLYGON`` or ``MULTIPOLYGON``."""
    gtype = geometry_type(wkt)
    parts_text = F.when(
        gtype == F.lit("MULTIPOLYGON"), F.regexp_extract_all(wkt, F.lit(_PART), 1)
    ).otherwise(F.array(wkt))

    def ring_vertices(ring_text: Column) -> Column:
        return F.transform(
            F.split(F.trim(ring_text), r"\s*,\s*"),
            lambda v: F.struct(
                F.split(F.trim(v), r"\s+")[0].cast("double").alias("x"),
                F.split(F.trim(v), r"\s+")[1].cast("double").alias("y"),
            ),
        )

    return F.transform(
        parts_text,
        lambda part: F.transform(F.regexp_extract_all(part, F.lit(_RING), 1), ring_vertices),
    )


def _num(c: Column) -> Column:
    return c.cast("string")


def to_wkt(parts: Column, gtype: Column) -> Column:
    """Write parts back as WKT of the given type (``POLYGON`` keeps only its one part)."""
    def ring_text(r: Column) -> Column:
        return F.concat(
            F.lit("("),
            F.array_join(F.transform(r, lambda v: F.concat_ws(" ", _num(v["x"]), _num(v["y"]))), ", "),
            F.lit(")"),
        )

    def part_text(p: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))

    return F.when(
        gtype == F.lit("MULTIPOLYGON"),
        F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(parts, part_text), ", "), F.lit(")")),
    ).otherwise(F.concat(F.lit("POLYGON "), part_text(parts[0])))


def ring_edges(ring: Column) -> Column:
    """Edges ``(ax, ay, bx, by)`` of a ring, adding the closing edge if it is open."""
    n = F.size(ring)
    inner = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: F.struct(
            ring[k - 1]["x"].alias("ax"), ring[k - 1]["y"].alias("ay"),
            ring[k]["x"].alias("bx"), ring[k]["y"].alias("by"),
        ),
    )
    closing = F.struct(
        ring[n - 1]["x"].alias("ax"), ring[n - 1]["y"].alias("ay"),
        ring[0]["x"].alias("bx"), ring[0]["y"].alias("by"),
    )
    edges = F.when(n >= 2, inner)
    is_open = (ring[n - 1]["x"] != ring[0]["x"]) | (ring[n - 1]["y"] != ring[0]["y"])
    return F.when((n >= 2) & is_open, F.concat(edges, F.array(closing))).otherwise(edges)


def geometry_stats(parts: Column) -> list[Column]:
    """Shape statistics of parsed parts: counts, extremes and whether all rings close."""
    rings = F.flatten(parts)
    verts = F.flatten(rings)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    closed = F.forall(
        rings,
        lambda r: (F.size(r) > 0)
        & (r[F.size(r) - 1]["x"] == r[0]["x"])
        & (r[F.size(r) - 1]["y"] == r[0]["y"]),
    )
    return [
        F.size(parts).cast("int").alias("n_parts"),
        F.size(rings).cast("int").alias("n_rings"),
        F.size(verts).cast("int").alias("n_vertices"),
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
        closed.alias("rings_closed"),
    ]
