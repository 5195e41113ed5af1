"""Clusters of neighbouring regions with high or low values: the Getis-Ord Gi* statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.geometry import parse_wkt, ring_edges


def region_neighbours(shapes: DataFrame, key: str = "geoid", wkt: str = "wkt") -> DataFrame:
    """``(key, neighbour)`` in both directions for regions whose boundaries share an edge.

    An edge is two different successive vertices in either order; holes and all parts count.
    Regions meet at their common edges in an equi-join, so only touching regions are paired.
    """
    rings = shapes.select(F.col(key).alias("a"), F.explode(F.flatten(parse_wkt(F.col(wkt)))).alias("ring"))
    edges = rings.select("a", F.explode(ring_edges(F.col("ring"))).alias("e")).where("e.ax != e.bx or e.ay != e.by")
    one, other = F.struct(F.col("e.ax").alias("x"), F.col("e.ay").alias("y")), F.struct(F.col("e.bx").alias("x"), F.col("e.by").alias("y"))
    edges = edges.select("a", F.least(one, other).alias("low"), F.greatest(one, other).alias("high")).distinct()
    met = edges.join(edges.withColumnRenamed("a", "b"), ["low", "high"]).where("a != b")
    return met.select(F.col("a").alias(key), F.col("b").alias("neighbour")).distinct()


def hot_spots(values: DataFrame, neighbours: DataFrame, key: str = "geoid", value: str = "high_risk_rate", critical: float = 1.96) -> DataFrame:
    """``key, n_neighbours, local_rate, z_score, hot_spot`` for every region with a value.

    ``local_rate`` is the mean over a region and its neighbours, and ``z_score`` compares it
    with the mean of all regions. It is null when every region is a neighbour or all values
    are equal, and such a region is ``none``.
    """
    rated = values.where(F.col(value).isNotNull()).select(F.col(key).alias("id"), F.col(value).alias("v"))
    links = neighbours.select(F.col(key).alias("id"), "neighbour")
    near = links.join(rated.toDF("neighbour", "near"), "neighbour").groupBy("id").agg(F.count(F.lit(1)).alias("k"), F.sum("near").alias("near"))
    whole = rated.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.stddev_pop("v").alias("s"), (F.min("v") == F.max("v")).alias("equal"))

    k = F.coalesce("k", F.lit(0))
    w, n = k + 1, F.col("whole.n")
    local = (F.col("v") + F.coalesce("near", F.lit(0.0))) / w
    spread = F.col("whole.s") * F.sqrt((n * w - w * w) / (n - 1))
    z = F.when((w < n) & ~F.col("whole.equal"), w * (local - F.col("whole.m")) / spread)
    sums = whole.select(F.struct("n", "m", "s", "equal")).scalar()
    out = rated.join(near, "id", "left").withColumn("whole", sums)
    return out.select(F.col("id").alias(key), k.cast("long").alias("n_neighbours"), local.alias("local_rate"), z.alias("z_score")).withColumn(
        "hot_spot", F.when(F.col("z_score") >= critical, "hot").when(F.col("z_score") <= -critical, "cold").otherwise("none")
    )
