"""Feature derivation: calendar parts, period flags, indicators and road flags as 0/1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.text import equals_flag, true_flag
from crashgrid.schema import (
    FEATURE_COLUMNS,
    HIGH_RISK_SEVERITY,
    ROAD_FLAGS,
    RUSH_HOURS,
    WEEKEND_DAYS,
)


def with_calendar(df: DataFrame, ts: str = "Start_Time") -> DataFrame:
    """``hour``, ``day_of_week`` (Sunday = 1), ``month`` and ``year`` of the wall clock."""
    t = F.col(ts)
    return df.withColumns(
        {
            "hour": F.hour(t),
            "day_of_week": F.dayofweek(t),
            "month": F.month(t),
            "year": F.year(t),
        }
    )


def with_period_flags(df: DataFrame, weekend: Sequence[int] = WEEKEND_DAYS,
                      rush_hours: Sequence[int] = RUSH_HOURS) -> DataFrame:
    """``is_weekend`` and ``is_rush_hour`` (rush hours apply on weekends too)."""
    return df.withColumns(
        {
            "is_weekend": F.col("day_of_week").isin(*weekend).cast("int"),
            "is_rush_hour": F.col("hour").isin(*rush_hours).cast("int"),
        }
    )


def with_night_flag(df: DataFrame, col: str = "Sunrise_Sunset") -> DataFrame:
    return df.withColumn("is_night", equals_flag(F.col(col), "Night"))


def with_high_risk(df: DataFrame, col: str = "Severity",
                   threshold: int = HIGH_RISK_SEVERITY) -> DataFrame:
    return df.withColumn("high_risk", (F.col(col) >= threshold).cast("int"))


def parse_flags(df: DataFrame, flags: Sequence[str] = ROAD_FLAGS) -> DataFrame:
    """Road-feature text to 0/1: 1 only for text equal to ``true`` ignoring case."""
    return df.withColumns({c: true_flag(F.col(c)) for c in flags if c in df.columns})


def build_features(clean: DataFrame) -> DataFrame:
    """The 37-column feature table, one row per clean row."""
    return (
        clean.transform(with_calendar)
        .transform(with_period_flags)
        .transform(with_night_flag)
        .transform(with_high_risk)
        .transform(parse_flags)
        .select(*FEATURE_COLUMNS)
    )
