"""Boundary ingest: polygon shapefiles to the boundary tables' columns with WKT.

A shapefile dataset is a ``.shp`` (geometry), ``.dbf`` (attributes) and ``.prj`` (reference
system) whose paths differ only in extension. The files are joined by path and each dataset
is decoded by itself on an executor, so many datasets decode in parallel and nothing passes
through the driver. Outer rings are clockwise and holes counter-clockwise in the format; a
hole belongs to the outer ring around it, wherever it stands in the shape.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference systems accepted as longitude/latitude degrees without a datum shift:
# NAD83 (EPSG:4269) and WGS84 (EPSG:4326) differ by about 1-2 m in the contiguous US.
ACCEPTED_DATUMS = ("NORTH_AMERICAN_1983", "NAD83", "WGS_1984", "WGS84", "WGS 84")
ACCEPTED_EPSG = (4269, 4326)

_POLYGON_TYPES = (5, 15, 25)  # Polygon, PolygonZ, PolygonM


def _ring_is_clockwise(xs: np.ndarray, ys: np.ndarray) -> bool:
    return float(np.sum((xs[1:] - xs[:-1]) * (ys[1:] + ys[:-1]))) > 0


def _inside(x: float, y: float, xs: np.ndarray, ys: np.ndarray) -> bool:
    """Whether a point lies in a closed ring (crossing count)."""
    x0, y0, x1, y1 = xs[:-1], ys[:-1], xs[1:], ys[1:]
    spans = (y0 > y) != (y1 > y)
    return bool(np.count_nonzero(x < (x1 - x0)[spans] * (y - y0[spans]) / (y1 - y0)[spans] + x0[spans]) % 2)


def _assign_holes(rings: list[tuple[np.ndarray, np.ndarray]]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Outer rings, each followed by its holes. A hole's vertex may touch its outer ring, so
    most of a few vertices decide; a hole in no ring stays with the last one."""
    outer = [k for k, ring in enumerate(rings) if k == 0 or _ring_is_clockwise(*ring)]
    parts = {k: [rings[k]] for k in outer}
    for k, (xs, ys) in enumerate(rings):
        if k not in parts:
            some = range(0, len(xs) - 1, max(1, len(xs) // 7))
            votes = [sum(_inside(xs[i], ys[i], *rings[o]) for i in some) for o in outer]
            best = max(range(len(outer)), key=lambda o: (votes[o], o))
            parts[outer[best]].append((xs, ys))
    return list(parts.values())


def _fmt(v: float) -> str:
    return repr(float(v))


def _wkt(parts: list[list[tuple[np.ndarray, np.ndarray]]]) -> str | None:
    if not parts:
        return None

    def ring(xs, ys):
        return "(" + ", ".join(f"{_fmt(x)} {_fmt(y)}" for x, y in zip(xs, ys)) + ")"

    texts = ["(" + ", ".join(ring(xs, ys) for xs, ys in p) + ")" for p in parts]
    return "POLYGON " + texts[0] if len(texts) == 1 else "MULTIPOLYGON (" + ", ".join(texts) + ")"


def decode_shp(data: bytes) -> list[str | None]:
    """WKT of every record of a polygon ``.shp`` file, in record order."""
    out: list[str | None] = []
    pos = 100
    n = len(data)
    while pos + 8 <= n:
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        start = pos + 8
        pos = start + 2 * words
        (stype,) = struct.unpack("<i", data[start:start + 4])
        if stype not in _POLYGON_TYPES:
            out.append(None)
            continue
        n_parts, n_points = struct.unpack("<ii", data[start + 36:start + 44])
        idx = np.frombuffer(data, "<i4", n_parts, start + 44)
        pts = np.frombuffer(data, "<f8", 2 * n_points, start + 44 + 4 * n_parts).reshape(-1, 2)
        bounds = list(idx) + [n_points]
        parts = _assign_holes([(pts[a:b, 0], pts[a:b, 1]) for a, b in zip(bounds, bounds[1:])])
        out.append(_wkt(parts))
    return out


def decode_dbf(data: bytes) -> pd.DataFrame:
    """Attribute table of a ``.dbf`` file; every field as stripped text, deleted rows dropped."""
    n_rec, header_len, rec_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, data[pos + 16]))
        pos += 32
    rows, keep = [], []
    for i in range(n_rec):
        rec = data[header_len + i * rec_len: header_len + (i + 1) * rec_len]
        keep.append(rec[:1] != b"*")
        vals, off = [], 1
        for _, width in fields:
            vals.append(rec[off:off + width].decode("utf-8", "replace").strip())
            off += width
        rows.append(vals)
    df = pd.DataFrame(rows, columns=[f for f, _ in fields])
    df["_keep"] = keep
    return df


def check_reference_system(prj: str | None) -> None:
    """Accept NAD83 or WGS84 geographic coordinates; reject anything else."""
    if prj is None:
        return
    text = prj.upper()
    if "PROJCS" in text or not any(d in text for d in ACCEPTED_DATUMS):
        raise ValueError(f"unsupported reference system: {prj[:80]}")


def to_wgs84(df: DataFrame, source_epsg: int) -> DataFrame:
    """Boundaries in WGS84 degrees. NAD83 is taken as equal to WGS84 (1-2 m apart in the
    contiguous US); other systems are rejected rather than silently misplaced."""
    if source_epsg not in ACCEPTED_EPSG:
        raise ValueError(f"EPSG:{source_epsg} is not supported; give NAD83 or WGS84 degrees")
    return df


BOUNDARY_SCHEMA = "geoid string, layer string, STATEFP string, COUNTYFP string, STUSPS string, NAME string, wkt string"


def boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of every file under a folder."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "content")


def read_boundaries(files: DataFrame) -> DataFrame:
    """One row per shape of every dataset among ``files`` (``path, content``).

    ``layer`` is ``state`` for datasets with the attribute STUSPS and ``county`` for those
    with COUNTYFP. Attributes that a dataset lacks are null. Datasets without a readable
    ``.shp`` and ``.dbf`` give no rows; projected coordinates stop the read.
    """
    kind = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    named = files.select(F.regexp_replace("path", r"\.[A-Za-z]+$", "").alias("stem"), kind.alias("kind"), "content")

    def of(extension: str) -> DataFrame:
        return named.where(F.col("kind") == extension).select("stem", F.col("content").alias(extension))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in BOUNDARY_SCHEMA.split(", ")]
        for batch in batches:
            for shp, dbf, prj in zip(batch["shp"], batch["dbf"], batch["prj"]):
                check_reference_system(bytes(prj).decode("latin-1") if prj is not None else None)
                try:
                    rows, shapes = decode_dbf(bytes(dbf)), decode_shp(bytes(shp))
                except (struct.error, IndexError, ValueError):
                    continue
                if len(rows) != len(shapes):
                    continue
                rows["layer"] = "state" if "STUSPS" in rows else "county" if "COUNTYFP" in rows else None
                rows["wkt"] = shapes
                rows = rows[rows["_keep"]].reindex(columns=[*columns, "_keep"]).astype(object)
                rows = rows.where(rows.notna(), None)
                rows["geoid"] = [s if c is None or s is None else s + c for s, c in zip(rows["STATEFP"], rows["COUNTYFP"])]
                yield rows[columns]

    return of("shp").join(of("dbf"), "stem").join(of("prj"), "stem", "left").mapInPandas(decode, BOUNDARY_SCHEMA)
