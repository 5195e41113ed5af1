"""Cleaning rules, their funnel and the rows they reject.

The rules apply in a fixed order: required fields, the coordinate box, then the duration
window. All counts of the funnel come from one aggregate with conditional counts, so the
typed layer is scanned once rather than once per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.text import label_by_words
from crashgrid.schema import (
    DURATION_RANGE_MIN,
    LAT_RANGE,
    LNG_RANGE,
    REQUIRED_COLUMNS,
    WEATHER_OTHER,
    WEATHER_RULES,
    WEATHER_UNKNOWN,
)

RULES = ("required_notnull", "coord_bbox", "duration")


def required_present(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def in_bbox(lat: str = "Start_Lat", lng: str = "Start_Lng",
            lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> Column:
    return F.col(lat).between(*lat_range) & F.col(lng).between(*lng_range)


# Added to both endpoints so every wall-clock time is after 1970: epoch seconds then
# truncate like a floor, and the shift cancels in the difference.
_SHIFT = "INTERVAL 800000 DAYS"


def _wall_seconds(ts: str) -> Column:
    """Whole seconds of a wall-clock timestamp (fraction cut off), with no time zone.

    Epoch seconds of a zone-less timestamp do not depend on the session zone, and each
    endpoint is referenced once, so the optimizer can inline it cheaply into filters.
    """
    return F.unix_timestamp(F.col(ts) + F.expr(_SHIFT))


def wall_micros(ts: str) -> Column:
    """Wall-clock microseconds of a time, for exact differences whatever the session time zone."""
    fraction = F.date_part(F.lit("SECOND"), F.col(ts)) * 1_000_000
    return _wall_seconds(ts) * 1_000_000 + F.pmod(fraction.cast("long"), F.lit(1_000_000))


def duration_seconds(start: str = "Start_Time", end: str = "End_Time") -> Column:
    """Whole seconds between the two times, each cut to whole seconds first.

    Exact whatever the session time zone, across daylight-saving changes and for any year.
    """
    return _wall_seconds(end) - _wall_seconds(start)


def duration_minutes(start: str = "Start_Time", end: str = "End_Time") -> Column:
    """Minutes between the two times, each cut to whole seconds first (00.9 to 01.1 is 1 s)."""
    return duration_seconds(start, end) / F.lit(60.0)


def in_duration(col: str = "duration_min", lo_hi=DURATION_RANGE_MIN) -> Column:
    return F.col(col).between(*lo_hi)


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    return df.filter(required_present(required))


def within_bbox(df: DataFrame, lat: str = "Start_Lat", lng: str = "Start_Lng",
                lat_range=LAT_RANGE, lng_range=LNG_RANGE) -> DataFrame:
    return df.filter(in_bbox(lat, lng, lat_range, lng_range))


def with_duration(df: DataFrame, start: str = "Start_Time", end: str = "End_Time") -> DataFrame:
    return df.withColumn("duration_min", duration_minutes(start, end))


def within_duration(df: DataFrame, lo: float = DURATION_RANGE_MIN[0],
                    hi: float = DURATION_RANGE_MIN[1]) -> DataFrame:
    return df.filter(in_duration("duration_min", (lo, hi)))


def _group_of(text: Column, low: Column) -> Column:
    return F.when(text.isNull(), WEATHER_UNKNOWN).otherwise(label_by_words(low, WEATHER_RULES, WEATHER_OTHER))


def weather_group(col: str = "Weather_Condition") -> Column:
    """Group of a weather text by the words in it; rows without text are a group of their own."""
    return _group_of(F.col(col), F.lower(col))


def categorize(df: DataFrame, col: str = "Weather_Condition", out: str = "weather_group") -> DataFrame:
    """Add the :func:`weather_group` of ``col``.

    The text is lower-cased in a projection of its own, which the optimizer keeps because
    merging it would repeat the lower-casing for every word.
    """
    return df.withColumn("_low", F.lower(col)).withColumn(out, _group_of(F.col("_low"), F.col("_low"))).drop("_low")


def impute_with_flag(df: DataFrame, col: str = "Precipitation_in", value: float = 0.0,
                     flag: str = "precip_missing") -> DataFrame:
    """Record where ``col`` is null in ``flag``, then fill it with ``value``."""
    return df.withColumns(
        {flag: F.col(col).isNull().cast("int"), col: F.coalesce(F.col(col), F.lit(value))}
    )


def clean(typed: DataFrame) -> DataFrame:
    """The clean layer: valid rows with duration, weather group and precipitation flag.

    The three rules apply in order, but only Severity needs its own not-null test: a null
    coordinate or time already fails the box or duration range. Keeping the filter this
    small matters because the optimizer inlines the typed expressions into it.
    """
    rows = (
        typed.filter(F.col("Severity").isNotNull() & in_bbox())
        .withColumn("duration_min", duration_minutes())
        .filter(in_duration())
        .transform(categorize)
    )
    return impute_with_flag(rows)


def failed_rule() -> Column:
    """First cleaning rule a typed row fails, or null when it passes all of them."""
    return (
        F.when(~required_present(), F.lit(RULES[0]))
        .when(~in_bbox(), F.lit(RULES[1]))
        .when(~in_duration("_dur"), F.lit(RULES[2]))
    )


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Every typed row the cleaning drops, with the first rule it fails."""
    with_dur = typed.withColumn("_dur", duration_minutes())
    return (
        with_dur.withColumn("failed_rule", failed_rule())
        .filter(F.col("failed_rule").isNotNull())
        .select(
            "ID", "State", "Severity", "Start_Time", "End_Time", "Start_Lat", "Start_Lng",
            F.col("_dur").alias("duration_min"), "failed_rule",
        )
    )


def funnel_counts(typed: DataFrame) -> DataFrame:
    """One row: input and rows left after each cumulative rule, from a single scan."""
    ok1 = required_present()
    ok2 = ok1 & in_bbox()
    ok3 = ok2 & F.coalesce(duration_minutes().between(*DURATION_RANGE_MIN), F.lit(False))
    return typed.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(ok1).alias("after_required_notnull"),
        F.count_if(F.coalesce(ok2, F.lit(False))).alias("after_coord_bbox"),
        F.count_if(F.coalesce(ok3, F.lit(False))).alias("after_duration_filter"),
    )


def cleaning_funnel(typed: DataFrame) -> DataFrame:
    """Rows left and dropped after each rule, one row per step (0 is the input)."""
    wide = funnel_counts(typed)
    def step(i: int, rule: str, left: Column, dropped: Column) -> Column:
        return F.struct(
            F.lit(i).alias("step"), F.lit(rule).alias("rule"),
            left.cast("long").alias("rows_left"), dropped.cast("long").alias("dropped"),
        )

    steps = F.array(
        step(0, "input", F.col("input"), F.lit(0)),
        step(1, RULES[0], F.col("after_required_notnull"),
             F.col("input") - F.col("after_required_notnull")),
        step(2, RULES[1], F.col("after_coord_bbox"),
             F.col("after_required_notnull") - F.col("after_coord_bbox")),
        step(3, RULES[2], F.col("after_duration_filter"),
             F.col("after_coord_bbox") - F.col("after_duration_filter")),
    )
    return wide.select(F.inline(steps)).select(
        F.col("step").cast("int"), "rule",
        F.col("rows_left").cast("long"), F.col("dropped").cast("long"),
    )


def cleaning_summary(typed: DataFrame) -> DataFrame:
    """One row: funnel counts, total dropped and clean rows per weather group.

    The funnel and the weather distribution come from one grouped scan: the rows are
    grouped by weather group with conditional counts, and the small per-group result is
    folded into the summary row.
    """
    ok1 = required_present()
    ok2 = ok1 & in_bbox()
    ok3 = F.coalesce(ok2 & duration_minutes().between(*DURATION_RANGE_MIN), F.lit(False))
    per_group = typed.groupBy(weather_group().alias("g")).agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(ok1).alias("n1"),
        F.count_if(F.coalesce(ok2, F.lit(False))).alias("n2"),
        F.count_if(ok3).alias("n3"),
    )
    summary = per_group.agg(
        F.sum("n_in").alias("input"),
        F.sum("n1").alias("after_required_notnull"),
        F.sum("n2").alias("after_coord_bbox"),
        F.sum("n3").alias("after_duration_filter"),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.when(F.col("n3") > 0, F.struct("g", "n3"))))
        ).alias("weather_group_distribution"),
    )
    return summary.select(
        F.coalesce(F.col("input"), F.lit(0)).cast("long").alias("input"),
        F.coalesce(F.col("after_required_notnull"), F.lit(0)).cast("long").alias("after_required_notnull"),
        F.coalesce(F.col("after_coord_bbox"), F.lit(0)).cast("long").alias("after_coord_bbox"),
        F.coalesce(F.col("after_duration_filter"), F.lit(0)).cast("long").alias("after_duration_filter"),
        F.coalesce(F.col("after_duration_filter"), F.lit(0)).cast("long").alias("output"),
        (F.coalesce(F.col("input"), F.lit(0)) - F.coalesce(F.col("after_duration_filter"), F.lit(0)))
        .cast("long").alias("dropped_total"),
        "weather_group_distribution",
    )
