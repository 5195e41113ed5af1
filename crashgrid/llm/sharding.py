"""Shards that each hold the whole mixture, by proportional stratified interleaving.

Rows are shuffled within their stratum by a seeded hash and get the fraction of the stratum
that lies before them. Sorted by that fraction, every stretch of rows holds each stratum in
its share of the whole, so cutting the order into equal stretches gives shards of one mixture.

Both ranks are counted in two steps: rows per narrow range of the sort key, then the place
within the range. Keys are spread evenly over their ranges, also those of a stratum with a
third of all rows, so no task ever sorts a whole stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.storage import materialise, small_side


def _ranked(rows: DataFrame, key: Column, within: list[str], order: list[str], ranges: int) -> DataFrame:
    """Add ``rank`` (from 0) by ``key``, a number from 0 up to but not including 1, among rows equal in ``within``."""
    rows = rows.withColumn("range", F.least(F.floor(key * ranges), F.lit(ranges - 1)))
    place = [*within, "range"]
    counts = rows.groupBy(*place).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*within).orderBy("range")) - F.col("n")
    starts = materialise(counts.select(*(F.col(c).alias(f"_{c}") for c in place), before.alias("before")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*place).orderBy(*order)) - 1)
    return rows.join(small_side(starts), same).withColumn("rank", F.col("rank") + F.col("before")).drop("range", "before", *(f"_{c}" for c in place))


def interleave_shards(docs: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0, range_rows: int = 50_000) -> DataFrame:
    """Every row of ``docs`` with ``shard`` (from 0) and ``slot``, its place there (from 0, without gaps).

    Row counts of shards differ by one at most, and so do those of one stratum, up to rounding
    at both ends of a shard. The result depends on the rows and ``seed`` only, not on their
    order or partitions. Rows without a stratum form one of their own; repeated rows are placed
    like all others. Columns named ``shard`` or ``slot`` are replaced.
    Only the columns of ``docs`` are moved, so leave out texts that needn't travel.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(stratum_col).alias("stratum"))
    rows = materialise(rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "row")))
    sizes = materialise(rows.groupBy("stratum").agg(F.count("*").alias("size")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = total // range_rows + 1

    rows = _ranked(rows, F.col("shuffled") / 2.0**64 + 0.5, ["stratum"], ["shuffled"], ranges)
    sizes = sizes.withColumnRenamed("stratum", "_stratum")
    rows = rows.join(small_side(sizes), F.col("stratum").eqNullSafe(F.col("_stratum")))
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("size")).drop("rank", "size", "_stratum")
    rows = _ranked(rows, F.col("fraction"), [], ["fraction", "stratum", "shuffled"], ranges)

    # Shard s starts at row ceil(s * total / shards).
    shard = F.floor((F.col("rank") * shards) / F.lit(total)).cast("int")
    first = F.ceil(shard.cast("long") * total / F.lit(shards))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.select(*kept, shard.alias("shard"), (F.col("rank") - first).cast("long").alias("slot"))
