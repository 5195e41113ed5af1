"""Missing weather readings from the same station's nearest report in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.functions.numeric import whole_units
from crashgrid.operators.cleaning import wall_micros

READINGS = ("Temperature_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph")


def fill_readings(rows: DataFrame, readings: tuple[str, ...] = READINGS, minutes: float = 120, station: str = "Airport_Code", time: str = "Weather_Timestamp") -> DataFrame:
    """``rows`` with null readings filled from the station's report nearest in time, and ``n_filled``.

    Reports before and after count alike; equally near ones give their mean. Nothing is taken
    from more than ``minutes`` away, and filled values never fill others. Rows without a station
    or a time stay as they are.

    Rows are first summed to one report per station and time. A station's reports are searched
    in stretches of time, each with the reports that its rows can reach, so a busy station is
    shared by many tasks and each search is one pass in either direction.
    """
    far = int(minutes * 60_000_000)
    stretch = max(12 * far, 3_600_000_000)
    rows = rows.withColumns({"_station": F.col(station), "_at": wall_micros(time)})
    sums = [F.when(F.count(r) > 0, F.struct(F.col("_at").alias("at"), F.sum(r).alias("total"), F.count(r).alias("n"))).alias(r) for r in readings]
    reports = rows.where("_station is not null and _at is not null").groupBy("_station", "_at").agg(*sums)
    reports = reports.withColumn("_part", F.explode(F.sequence(whole_units(F.col("_at") - far, stretch), whole_units(F.col("_at") + far, stretch))))
    part = Window.partitionBy("_station", "_part").rowsBetween(Window.unboundedPreceding, 0)
    before, after = part.orderBy("_at"), part.orderBy(F.desc("_at"))
    found = {f"{r}_{side}": F.last(r, ignorenulls=True).over(w) for side, w in (("a", before), ("b", after)) for r in readings}
    reports = reports.select("_station", "_at", "_part", *(c.alias(name) for name, c in found.items())).where(F.col("_part") == whole_units(F.col("_at"), stretch))

    def nearest(r: str):
        a, b = F.col(f"{r}_a"), F.col(f"{r}_b")
        back = F.when(F.col("_at") - a["at"] <= far, F.col("_at") - a["at"])
        ahead = F.when(b["at"] - F.col("_at") <= far, b["at"] - F.col("_at"))
        mean = F.when(back == ahead, (a["total"] + b["total"]) / (a["n"] + b["n"]))
        return F.coalesce(mean, F.when(ahead.isNull() | (back < ahead), a["total"] / a["n"]), b["total"] / b["n"])

    def within(r: str):
        return ((F.col("_at") - F.col(f"{r}_a.at")) <= far) | ((F.col(f"{r}_b.at") - F.col("_at")) <= far)

    reports = reports.select("_station", "_at", *(F.when(within(r), nearest(r)).alias(f"_{r}") for r in readings))
    filled = rows.join(reports, ["_station", "_at"], "left")
    count = sum((F.col(r).isNull() & F.col(f"_{r}").isNotNull()).cast("int") for r in readings)
    filled = filled.withColumn("n_filled", count).withColumns({r: F.coalesce(r, f"_{r}") for r in readings})
    return filled.drop("_station", "_at", *(f"_{r}" for r in readings))
