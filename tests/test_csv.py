"""Raw CSV keeps every field's text and finds columns by header name."""

from __future__ import annotations

import os

import pytest

from crashgrid.operators.ingest import typed_records
from crashgrid.sources.tables import column_name, read_raw_csv
from crashgrid.streaming.pipelines import start_typed_ingest

# Made-up records: quotes, commas, a backslash, a line break and outer white space in one field.
TRICKY = 'Exit ""7"", closed \\ \n at "" night '
PLAIN = 'Exit "7", closed \\ \n at " night '


def _write(path, lines):
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_header_names():
    names = ["Distance(mi)", "Humidity(%)", "Wind_Speed(mph)", "State"]
    assert [column_name(n) for n in names] == ["Distance_mi", "Humidity_pct", "Wind_Speed_mph", "State"]


def test_editions_with_other_columns(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    _write(a, ["ID,Description,Distance(mi),State,City", f'A-1,"{TRICKY}",1.5,PT,""', "A-2,plain,,PT,"])
    _write(b, ["Side,State,Distance(mi),Description,ID", "R,QT,2,Fähre,A-3"])
    got = {r.ID: r for r in read_raw_csv(spark, a, b).collect()}
    assert got["A-1"].Description == PLAIN and got["A-1"].State == "PT" and got["A-1"].City == ""
    assert got["A-2"].City is None and got["A-2"].Distance_mi is None
    assert (got["A-3"].State, got["A-3"].Distance_mi, got["A-3"].Description, got["A-3"].City) == ("QT", "2", "Fähre", None)
    assert len(got["A-1"]) == 46


def test_a_file_with_another_header_stops_the_read(spark, scratch):
    path = os.path.join(scratch, "mixed")
    _write(path, ["ID,State", "A-1,PT"])
    with open(os.path.join(path, "qart.csv"), "w", encoding="utf-8") as f:
        f.write("State,ID\nPT,A-2\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, path).select("ID", "State").collect()


def test_stream_reads_columns_by_name(spark, scratch):
    source = os.path.join(scratch, "landing")
    _write(source, ["State,Description,ID", f'PT,"{TRICKY}",A-1'])
    sink = os.path.join(scratch, "sink")
    start_typed_ingest(spark, source, sink, os.path.join(scratch, "ckpt"), fmt="csv").awaitTermination()
    schema = typed_records(read_raw_csv(spark, source)).schema
    row = spark.read.schema(schema).parquet(sink).first()
    assert (row.ID, row.State, row.Description) == ("A-1", "PT", PLAIN)
