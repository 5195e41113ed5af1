"""Updating the typed layer with a newer edition. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from crashgrid.plans.editions import _may_hold, take_edition


def test_new_rows_replace_all_stored_rows_of_their_key(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("B", 3), (None, 4)], "ID string, v int")
    edition = spark.createDataFrame([(5, "b"), (5, "b"), (6, "c"), (7, None)], "v int, ID string")
    once = take_edition(stored, edition.where("ID is not null"))
    want = [("B", 3), ("a", 1), ("a", 1), ("b", 5), ("b", 5), ("c", 6), (None, 4)]
    key = lambda row: (row[0] is None, row[0] or "", row[1])
    assert sorted(map(tuple, once.collect()), key=key) == want
    assert sorted(map(tuple, take_edition(once, edition.where("ID is not null")).collect()), key=key) == want
    assert take_edition(stored.limit(0), edition.limit(0)).count() == 0


def test_only_rows_whose_key_the_edition_may_hold_are_looked_up(spark):
    stored = spark.range(20_000).selectExpr("concat('A-', id) AS ID", "id AS v")
    edition = stored.where("v % 10 = 0")
    held = {(r.real, r._held): r["count"] for r in _may_hold(stored, edition, "ID").groupBy((F.col("v") % 10 == 0).alias("real"), "_held").count().collect()}
    assert held[True, True] == 2_000 and (True, False) not in held
    assert held[False, False] > 17_900
    assert take_edition(stored, edition).exceptAll(stored).isEmpty() and take_edition(stored, edition).count() == 20_000
