"""County reports, map layers and exports follow from the county counts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from crashgrid.plans import layers as L
from crashgrid.plans import queries as Q


def test_top_counties_are_the_first_of_the_report(spark, small_dir):
    report = [tuple(r) for r in Q.one_state_report(spark, small_dir).collect()]
    top = Q.top_counties_in_state(spark, small_dir).toPandas()
    assert list(top.geoid) == [r[0] for r in report[:10]] and list(top.n_accidents) == [r[2] for r in report[:10]]


def test_inside_and_outside_rows_cover_the_state(spark, small_dir):
    state = L.busiest_state(L.typed_layer(spark, small_dir))
    pairs = L.county_pairs(spark, small_dir, L.typed_layer(spark, small_dir).where(F.col("State") == state))
    where = {r.same: r["count"] for r in pairs.groupBy((F.col("poly_state") == state).alias("same")).count().collect()}
    inside, outside = (query(spark, small_dir).toPandas().n_accidents.sum() for query in (Q.one_state_report, Q.one_state_outside_counties))
    assert (inside, outside) == (where[True], where.get(False, 0))


def test_state_year_slice(spark, small_dir):
    state = L.busiest_state(L.typed_layer(spark, small_dir))
    got = Q.state_year_county_risk(spark, small_dir).toPandas()
    assert len(got) and got.geoid.is_unique and got.high_risk_rate.dropna().between(0, 1).all()
    assert got.n_accidents.sum() <= L.clean_layer(spark, small_dir).where(F.col("State") == state).count()
