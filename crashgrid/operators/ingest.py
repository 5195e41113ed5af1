"""Lenient typing of the raw records (the typed layer) and its validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.casting import lenient_double, lenient_int, lenient_timestamp
from crashgrid.functions.numeric import half_up_ratio
from crashgrid.schema import DOUBLE_COLUMNS, INT_COLUMNS, TIMESTAMP_COLUMNS


def cast_columns(
    df: DataFrame,
    ints: Sequence[str] = INT_COLUMNS,
    timestamps: Sequence[str] = TIMESTAMP_COLUMNS,
    doubles: Sequence[str] = DOUBLE_COLUMNS,
) -> DataFrame:
    """Type the named columns in one projection; bad text becomes null, order is kept.

    Columns missing from ``df`` are skipped, so a table with fewer readings still types.
    """
    present = set(df.columns)
    exprs = {}
    for c in ints:
        if c in present:
            exprs[c] = lenient_int(F.col(c))
    for c in timestamps:
        if c in present:
            exprs[c] = lenient_timestamp(F.col(c))
    for c in doubles:
        if c in present:
            exprs[c] = lenient_double(F.col(c))
    return df.withColumns(exprs)


def typed_records(raw: DataFrame) -> DataFrame:
    """The typed layer: every raw row, 16 columns typed, 30 copied unchanged."""
    return cast_columns(raw)


def cast_failure_counts(
    raw: DataFrame,
    ints: Sequence[str] = INT_COLUMNS,
    timestamps: Sequence[str] = TIMESTAMP_COLUMNS,
    doubles: Sequence[str] = DOUBLE_COLUMNS,
) -> DataFrame:
    """Per typed column: non-null raw values, how many failed to convert, and the rate.

    One aggregate over the raw table computes all counts in a single scan; the wide row is
    then turned into one row per column.
    """
    cols = [c for c in (*ints, *timestamps, *doubles) if c in raw.columns]
    # Build raw and typed values side by side in one projection.
    side = raw.select(
        *[F.col(c).alias(f"r_{i}") for i, c in enumerate(cols)],
    )
    side = side.withColumns(
        {
            f"t_{i}": (
                lenient_int(F.col(f"r_{i}")) if c in ints
                else lenient_timestamp(F.col(f"r_{i}")) if c in timestamps
                else lenient_double(F.col(f"r_{i}"))
            )
            for i, c in enumerate(cols)
        }
    )
    aggs = []
    for i, _ in enumerate(cols):
        aggs.append(F.count(F.col(f"r_{i}")).alias(f"n_{i}"))
        aggs.append(
            F.count_if(F.col(f"r_{i}").isNotNull() & F.col(f"t_{i}").isNull()).alias(f"f_{i}")
        )
    wide = side.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").cast("long").alias("n_text"),
                F.col(f"f_{i}").cast("long").alias("n_failed"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return (
        wide.select(F.inline(rows))
        .withColumn("failed_rate", half_up_ratio(F.col("n_failed"), F.col("n_text"), 4))
    )
