"""Pairs of incidents where the second began close by while the first was still open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.operators.cleaning import wall_micros
from crashgrid.operators.proximity import Cells, great_circle_km

#: Length of a time slot. An incident is open for 1,440 minutes at most, so for 7 slots.
SLOT_SECONDS = 4 * 3600


def follow_on_pairs(incidents: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """``primary_id, secondary_id, minutes_after, distance_km``, one row per pair of IDs.

    ``incidents`` has ``ID, Start_Time, End_Time, Start_Lat, Start_Lng``. The second incident
    starts after the first one's start, not after its end, and within ``radius_km``. Several
    rows of an ID count as one incident; the least time and distance over them are returned.

    Both sides meet in cells of latitude band, longitude cell and time slot, so the join never
    compares incidents that are far apart in place or time. The first incident goes to every
    cell that it can reach, the second one to its own, so that each pair of rows meets once.
    Cells are four times as wide as the radius, so that most incidents go to one or two.
    """
    cells = Cells(radius_km, span=4)
    rows = incidents.select("ID", wall_micros("Start_Time").alias("t0"), wall_micros("End_Time").alias("t1"), F.col("Start_Lat").alias("lat"), F.col("Start_Lng").alias("lng")).distinct()
    slot = SLOT_SECONDS * 1_000_000

    second = rows.select(F.col("ID").alias("secondary_id"), F.col("t0").alias("t"), F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"))
    second = second.withColumn("cell", cells.own(F.col("lat_b"), F.col("lng_b"))).withColumn("slot", F.floor(F.col("t") / slot))
    first = rows.where("t1 > t0").withColumn("cell", F.explode(cells.reached(F.col("lat"), F.col("lng"))))
    first = first.withColumn("slot", F.explode(F.sequence(F.floor(F.col("t0") / slot), F.floor(F.col("t1") / slot))))

    met = first.join(second, ["cell", "slot"]).where("ID != secondary_id and t > t0 and t <= t1")
    met = met.withColumn("km", great_circle_km(F.col("lat"), F.col("lng"), F.col("lat_b"), F.col("lng_b"))).where(F.col("km") <= radius_km)
    return met.groupBy(F.col("ID").alias("primary_id"), "secondary_id").agg(
        (F.min(F.col("t") - F.col("t0")) / 60_000_000).alias("minutes_after"), F.min("km").alias("distance_km")
    )
