"""Kept results follow their input files."""

from __future__ import annotations

import os

from crashgrid.plans import layers as L
from crashgrid.plans import modelling
from crashgrid.sources import reuse
from crashgrid.sources.checkpoints import METHOD_LIMIT, materialise
from crashgrid.sources.tables import read_counties, read_raw_records


def test_new_files_are_seen_within_a_session(spark, small_dir, scratch):
    records, shapes = os.path.join(scratch, "accident_records.parquet"), os.path.join(scratch, "county_shapes.parquet")
    first, second = read_raw_records(spark, small_dir).randomSplit([1.0, 1.0], seed=1)
    first.write.parquet(records)
    read_counties(spark, small_dir).where("COUNTYFP < '010'").write.parquet(shapes)
    before, index = modelling.model_rows(spark, scratch), L.county_index(spark, scratch)
    assert modelling.model_rows(spark, scratch) is before and L.county_index(spark, scratch) is index
    n = before.count()
    second.write.mode("append").parquet(records)
    read_counties(spark, small_dir).where("COUNTYFP >= '010'").write.mode("append").parquet(shapes)
    assert modelling.model_rows(spark, scratch).count() == L.feature_layer(spark, scratch).count() > n
    again = L.county_index(spark, scratch)
    assert again is not index and again is L.county_index(spark, scratch)
    reuse.release_kept()
    assert not reuse._KEPT


def test_rows_are_kept_by_methods_that_the_jvm_compiles(spark):
    before = spark.conf.get(METHOD_LIMIT)
    limits = []

    class Rows:
        sparkSession = spark

        def checkpoint(self, eager):
            limits.append(spark.conf.get(METHOD_LIMIT))

    materialise(Rows())
    assert limits == ["8000"] and spark.conf.get(METHOD_LIMIT) == before
