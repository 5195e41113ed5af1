"""Edge rows for the typing, cleaning, feature and report rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashgrid.functions.casting import lenient_double, lenient_int, lenient_timestamp
from crashgrid.functions.numeric import half_up_ratio
from crashgrid.operators import cleaning, features, regions


def test_lenient_casts(spark):
    df = spark.createDataFrame(
        [("2016-02-08 05:46:00", "2", "1.5"), ("2016-02-08 05:46:00.000000000", "2.0", "N/A"),
         ("junk", "x", ""), ("2016-02-08", "high", "-"), ("2016-02-08 05:46:00.1234567", None, "NaN")],
        "t string, s string, d string",
    )
    rows = df.select(lenient_timestamp(F.col("t")).alias("t"), lenient_int(F.col("s")).alias("s"),
                     lenient_double(F.col("d")).alias("d")).collect()
    ts = dt.datetime(2016, 2, 8, 5, 46)
    assert [r.t for r in rows] == [ts, ts, None, None, dt.datetime(2016, 2, 8, 5, 46, 0, 123456)]
    assert [r.s for r in rows] == [2, 2, None, None, None]
    assert [r.d for r in rows] == [1.5, None, None, None, None]


def test_text_with_a_trailing_line_break_is_not_typed(spark):
    df = spark.createDataFrame([(f"2{end}", f"2016-02-08 05:46:00{end}", f"1.5{end}") for end in ("\n", "\r\n", "\u2028", ".0\n")], "s string, t string, d string")
    rows = df.select(lenient_int(F.col("s")), lenient_timestamp(F.col("t")), lenient_double(F.col("d"))).collect()
    assert {tuple(r) for r in rows} == {(None, None, None)}


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 32), (3, 20000), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 4)).collect()]
    assert got == [0.0313, 0.0002, 0.0, None]


def _typed(spark, rows):
    schema = ("Severity int, Start_Time timestamp_ntz, End_Time timestamp_ntz, Start_Lat double, "
              "Start_Lng double, Weather_Condition string, Precipitation_in double")
    return spark.createDataFrame(rows, schema).withColumns(
        {"ID": F.lit("A-1"), "State": F.lit("S1")}
    )


def test_box_and_duration_edges(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [
        (2, t0, t0 + dt.timedelta(minutes=5), 17.5, -100.0, None, None),    # keep
        (2, t0, t0 + dt.timedelta(minutes=5), 72.0, -65.0, None, None),     # keep
        (2, t0, t0 + dt.timedelta(minutes=5), 17.49, -100.0, None, None),   # box
        (2, t0, t0 + dt.timedelta(minutes=5), 30.0, -64.99, None, None),    # box
        (2, t0, t0 - dt.timedelta(seconds=1), 30.0, -100.0, None, None),    # duration
        (2, t0, t0, 30.0, -100.0, None, None),                              # keep
        (2, t0, t0 + dt.timedelta(seconds=86400), 30.0, -100.0, None, None),  # keep
        (2, t0, t0 + dt.timedelta(seconds=86401), 30.0, -100.0, None, None),  # duration
        (None, t0, t0, 30.0, -100.0, None, None),                           # required
    ]
    typed = _typed(spark, rows)
    assert cleaning.clean(typed).count() == 4
    funnel = [(r.step, r.rows_left, r.dropped) for r in cleaning.cleaning_funnel(typed).orderBy("step").collect()]
    assert funnel == [(0, 9, 0), (1, 8, 1), (2, 6, 2), (3, 4, 2)]
    rules = sorted(r.failed_rule for r in cleaning.rejected_rows(typed).collect())
    assert rules == ["coord_bbox", "coord_bbox", "duration", "duration", "required_notnull"]


def test_duration_cuts_to_whole_seconds(spark):
    a = dt.datetime(2020, 1, 1, 0, 0, 0, 900000)
    b = dt.datetime(2020, 1, 1, 0, 0, 1, 100000)
    df = _typed(spark, [(2, a, b, 30.0, -100.0, None, None)])
    assert cleaning.clean(df).first().duration_min == 1 / 60


def test_weather_groups_and_imputation(spark):
    texts = ["Thunder and Hail", "Light Freezing Fog", "Light Snow Shower", "Rain / Windy",
             "Fair / Windy", "Volcanic Ash", None, " CLEAR "]
    t0 = dt.datetime(2020, 1, 1)
    rows = [(2, t0, t0, 30.0, -100.0, w, None if i == 0 else 0.0) for i, w in enumerate(texts)]
    out = cleaning.clean(_typed(spark, rows)).collect()
    assert [r.weather_group for r in out] == ["Thunderstorm", "Snow_Ice", "Snow_Ice", "Rain", "Windy_Dust",
                                              "Other", "Unknown", "Clear"]
    assert (out[0].Precipitation_in, out[0].precip_missing) == (0.0, 1)
    assert (out[1].Precipitation_in, out[1].precip_missing) == (0.0, 0)


def test_period_and_text_flags(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 2, 7, 9, 59), "Night", "True", 3),   # Sunday
         (dt.datetime(2016, 2, 8, 10, 0), "night", "TRUE", 2),   # Monday
         (dt.datetime(2016, 2, 9, 10, 0), None, "1", 2),
         (dt.datetime(2016, 2, 10, 10, 0), "Day", None, 4)],
        "Start_Time timestamp_ntz, Sunrise_Sunset string, Junction string, Severity int",
    )
    out = (df.transform(features.with_calendar).transform(features.with_period_flags)
           .transform(features.with_night_flag).transform(features.with_high_risk)
           .transform(lambda d: features.parse_flags(d, ["Junction"])).collect())
    assert [(r.day_of_week, r.is_weekend, r.is_rush_hour) for r in out[:2]] == [(1, 1, 1), (2, 0, 0)]
    assert [r.is_night for r in out] == [1, 0, None, 0]
    assert [r.Junction for r in out] == [1, 1, 0, None]
    assert [r.high_risk for r in out] == [1, 0, 0, 1]


def test_label_mismatch_ignores_null_label(spark):
    pairs = spark.createDataFrame([("S1", "S1"), ("S1", "S2"), (None, "S2"), ("S1", "S2")],
                                  "State string, poly_state string")
    assert [(r.labeled_state, r.poly_state, r["count"]) for r in regions.label_mismatch(pairs).collect()] == [
        ("S1", "S2", 2)]


def test_duration_is_wall_clock_in_any_zone(spark):
    cases = [("1969-12-31 23:59:58.5", "1969-12-31 23:59:59", 1), ("0001-01-01 00:00:00.9", "0001-01-01 00:00:01.1", 1),
             ("2020-03-08 01:30:00", "2020-03-08 03:30:00", 7200), ("2020-11-01 00:30:00", "2020-11-01 02:30:00", 7200),
             ("9999-12-31 23:59:58.2", "9999-12-31 23:59:59.9", 1)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b string").select(
                F.col("a").cast("timestamp_ntz").alias("Start_Time"), F.col("b").cast("timestamp_ntz").alias("End_Time"))
            got = [r[0] for r in df.select(cleaning.duration_seconds()).collect()]
            assert got == [s for _, _, s in cases], tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
