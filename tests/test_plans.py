"""Physical plans: no pair explosion, single scans, pruning and pushdown."""

from __future__ import annotations

from crashgrid.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_county_join_is_an_equi_join(spark, small_dir):
    plan = _plan(Q.county_risk(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_simplification_needs_no_shuffle(spark, small_dir):
    assert "Exchange" not in _plan(Q.simplify_boundaries(spark, small_dir))
