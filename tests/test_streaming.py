"""Streams equal the batch layers and survive a restart from their checkpoint."""

from __future__ import annotations

import os

from crashgrid.operators.cleaning import clean
from crashgrid.operators.ingest import typed_records
from crashgrid.plans import queries as Q
from crashgrid.plans.streams import typed_schema
from crashgrid.schema import RAW_COLUMNS
from crashgrid.sources.tables import read_raw_records
from crashgrid.streaming import pipelines as P

# Keep padded text padded when writing the landing files.
CSV_OPTS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def test_typed_ingest_restarts_without_loss_or_doubling(spark, small_dir, scratch):
    raw = read_raw_records(spark, small_dir)
    landing = os.path.join(scratch, "landing")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=5)
    sink, ckpt = os.path.join(scratch, "typed"), os.path.join(scratch, "ckpt")
    parts[0].write.options(**CSV_OPTS).csv(os.path.join(landing, "batch0"))
    # a first run sees one file batch, then stops
    P.start_typed_ingest(spark, os.path.join(landing, "*"), sink, ckpt, fmt="csv").awaitTermination()
    for i in (1, 2):
        parts[i].write.options(**CSV_OPTS).csv(os.path.join(landing, f"batch{i}"))
    # restart from the same checkpoint: only the new files are processed
    P.start_typed_ingest(spark, os.path.join(landing, "*"), sink, ckpt, fmt="csv").awaitTermination()
    P.start_typed_ingest(spark, os.path.join(landing, "*"), sink, ckpt, fmt="csv").awaitTermination()
    got = spark.read.schema(typed_schema(spark)).parquet(sink).select(*RAW_COLUMNS)
    want = typed_records(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_stream_places_late_records_in_their_day(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    raw = read_raw_records(spark, small_dir)
    # deliver the newest incidents first and the oldest last, so most records arrive late
    late = raw.filter(F.col("Start_Time") < "2019-01-01")
    early = raw.filter(~(F.col("Start_Time") < "2019-01-01") | F.col("Start_Time").isNull())
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    early.write.parquet(os.path.join(landing, "a"))
    P.start_daily_risk(spark, os.path.join(landing, "*"), table, ckpt).awaitTermination()
    late.write.parquet(os.path.join(landing, "b"))
    P.start_daily_risk(spark, os.path.join(landing, "*"), table, ckpt).awaitTermination()
    got = sorted(P.daily_report(spark.read.parquet(table)).collect())
    assert got == sorted(Q.daily_risk(spark, small_dir).collect())


def test_open_incidents_count_once_across_a_restart(spark, small_dir, scratch):
    raw = read_raw_records(spark, small_dir)
    landing, table, ckpt = (os.path.join(scratch, name) for name in ("landing", "counts", "ckpt"))
    for name, part in zip("abc", [*raw.randomSplit([1.0, 1.0], seed=4), raw.limit(200)], strict=True):  # the last ones come again
        part.write.parquet(os.path.join(landing, name))
        P.start_open_incidents(spark, os.path.join(landing, "*"), table, ckpt).awaitTermination()
    got = {(r.State, r.hour): r.n_open for r in P.open_report(spark.read.parquet(table)).collect()}
    want = P.open_hours(clean(typed_records(raw))).distinct().groupBy("State", "hour").count().collect()
    assert got == {(r.State, r.hour): r["count"] for r in want} and len(got) > 100
