"""Shapefile boundary ingest round-trips polygons, holes, parts and attributes."""

from __future__ import annotations

import os
import struct

import pytest

from crashgrid.sources.boundaries import boundary_files, read_boundaries, to_wgs84

# Made-up shapes for the test: a square, a square with a hole, and two separate parts.
SHAPES = [
    ("01", "001", "Alpha", [[(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]],
     "POLYGON ((0.0 0.0, 0.0 4.0, 4.0 4.0, 4.0 0.0, 0.0 0.0))"),
    ("01", "003", "Beta", [[(10, 0), (10, 4), (14, 4), (14, 0), (10, 0)],
                           [(11, 1), (13, 1), (13, 3), (11, 3), (11, 1)]],
     "POLYGON ((10.0 0.0, 10.0 4.0, 14.0 4.0, 14.0 0.0, 10.0 0.0), (11.0 1.0, 13.0 1.0, 13.0 3.0, 11.0 3.0, 11.0 1.0))"),
    ("02", "005", "Gamma", [[(20, 0), (20, 1), (21, 1), (21, 0), (20, 0)],
                            [(22, 0), (22, 1), (23, 1), (23, 0), (22, 0)]],
     "MULTIPOLYGON (((20.0 0.0, 20.0 1.0, 21.0 1.0, 21.0 0.0, 20.0 0.0)), "
     "((22.0 0.0, 22.0 1.0, 23.0 1.0, 23.0 0.0, 22.0 0.0)))"),
]
NAD83 = 'GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137,298.257222101]]]'


def _write_shapefile(folder, stem, shapes, prj=NAD83):
    recs = []
    for i, (_, _, _, rings, _) in enumerate(shapes, 1):
        pts = [p for r in rings for p in r]
        starts, k = [], 0
        for r in rings:
            starts.append(k)
            k += len(r)
        body = struct.pack("<i", 5) + struct.pack("<4d", 0, 0, 0, 0) + struct.pack("<ii", len(rings), len(pts))
        body += struct.pack(f"<{len(starts)}i", *starts)
        body += b"".join(struct.pack("<2d", x, y) for x, y in pts)
        recs.append(struct.pack(">ii", i, len(body) // 2) + body)
    content = b"".join(recs)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(content)) // 2) + struct.pack("<2i", 1000, 5)
    header += struct.pack("<8d", 0, 0, 0, 0, 0, 0, 0, 0)
    with open(os.path.join(folder, stem + ".shp"), "wb") as f:
        f.write(header + content)
    fields = [("STATEFP", 2), ("COUNTYFP", 3), ("NAME", 10)]
    rec_len = 1 + sum(w for _, w in fields)
    hdr_len = 32 + 32 * len(fields) + 1
    dbf = struct.pack("<BBBBIHH20x", 3, 26, 1, 1, len(shapes), hdr_len, rec_len)
    for name, w in fields:
        dbf += name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14
    dbf += b"\x0d"
    for s in shapes:
        dbf += b" " + b"".join(str(v).encode().ljust(w) for v, (_, w) in zip(s[:3], fields))
    dbf += b"\x1a"
    with open(os.path.join(folder, stem + ".dbf"), "wb") as f:
        f.write(dbf)
    with open(os.path.join(folder, stem + ".prj"), "w") as f:
        f.write(prj)


def test_read_boundaries_round_trip(spark, scratch):
    for folder, shapes in (("a", SHAPES[:2]), ("b", SHAPES[2:])):  # the same file name in two folders
        os.makedirs(os.path.join(scratch, folder))
        _write_shapefile(os.path.join(scratch, folder), "counties", shapes)
    got = {r.geoid: r for r in read_boundaries(boundary_files(spark, scratch)).collect()}
    assert len(got) == 3
    for sfp, cfp, name, _, wkt in SHAPES:
        row = got[sfp + cfp]
        assert (row.layer, row.STATEFP, row.COUNTYFP, row.STUSPS, row.NAME, row.wkt) == ("county", sfp, cfp, None, name, wkt)


def test_holes_belong_to_the_ring_around_them(spark, scratch):
    near = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
    far = [(10, 0), (10, 4), (14, 4), (14, 0), (10, 0)]
    hole = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
    _write_shapefile(scratch, "parts", [("01", "001", "Alpha", [near, far, hole], None)])
    wkt = read_boundaries(boundary_files(spark, scratch)).first().wkt
    assert wkt == ("MULTIPOLYGON (((0.0 0.0, 0.0 4.0, 4.0 4.0, 4.0 0.0, 0.0 0.0), (1.0 1.0, 2.0 1.0, 2.0 2.0, 1.0 2.0, 1.0 1.0)), "
                   "((10.0 0.0, 10.0 4.0, 14.0 4.0, 14.0 0.0, 10.0 0.0)))")


def test_unreadable_datasets_give_no_rows(spark, scratch):
    _write_shapefile(scratch, "whole", SHAPES[:1])
    _write_shapefile(scratch, "cut", SHAPES[:1])
    with open(os.path.join(scratch, "cut.dbf"), "wb") as f:  # corrupted on purpose for the test
        f.write(b"xx")
    assert read_boundaries(boundary_files(spark, scratch)).count() == 1


def test_projected_systems_are_rejected(spark, scratch):
    _write_shapefile(scratch, "projected", SHAPES[:1], prj='PROJCS["NAD_1983_UTM_Zone_17N",GEOGCS["GCS_North_American_1983"]]')
    with pytest.raises(Exception):
        read_boundaries(boundary_files(spark, scratch)).collect()
    df = spark.createDataFrame([("x",)], "a string")
    assert to_wgs84(df, 4269) is df
    with pytest.raises(ValueError):
        to_wgs84(df, 3857)
