"""Dense clusters of incidents of any shape (DBSCAN), without comparing all rows of a busy place.

Cells are so small that any two rows of one cell are near each other. All rows of a cell with
``min_rows`` rows are therefore dense without a look at their neighbours, and the dense rows of
one cell belong together. Only rows of thin cells, a few each, count their neighbours one by one.
Cells are linked by one row of each quarter where that is enough; only pairs of cells that are
still in different clusters then compare all their rows.

Joins are told to merge sorted rows. Otherwise Spark, which can't know how many cells a row
reaches, may gather one side on the driver to send it to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.functions.numeric import half_up_ratio
from crashgrid.operators.proximity import Cells, great_circle_km
from crashgrid.sources.checkpoints import materialise


def _measured(df: DataFrame) -> DataFrame:
    """``df`` computed, with its true size. The planner's estimate for a join multiplies those of both sides, and after
    some rounds it would be a number so long that planning takes longer than the work."""
    rows = df.persist()
    rows.count()
    kept = materialise(rows.select("*"))
    rows.unpersist()
    return kept


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, cluster)`` for both ends of all ``links`` (a, b): one node that stands for all that links lead to.

    In each round every node moves to the first of itself and its neighbours, in an order that
    is drawn anew, and links go with their ends. That leaves a fraction of the nodes, however
    long the chains are. The moves are then followed back from the last round to the first.
    """
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    links = links.select(F.inline(F.array(there, back))).distinct()
    moves: list[DataFrame] = []
    while True:
        links = _measured(links)
        if moves and links.isEmpty():
            break
        order = lambda node, seed=len(moves): F.struct(F.xxhash64(node, F.lit(seed)), F.col(node).alias("node"))
        first = links.groupBy("a").agg(F.min(order("b")).alias("first"))
        moves.append(_measured(first.select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("cluster"))))
        for end in ("a", "b"):
            links = links.join(moves[-1].toDF(end, f"new_{end}").hint("merge"), end)
        links = links.where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
    groups = moves.pop()
    while moves:
        later = groups.toDF("cluster", "later").hint("merge")
        groups = _measured(moves.pop().join(later, "cluster", "left").select("node", F.coalesce("later", "cluster").alias("cluster")))
    return groups


def dense_clusters(rows: DataFrame, radius_km: float = 5.0, min_rows: int = 10) -> DataFrame:
    """``first_lat, first_lng, n_dense, n_accidents, high_risk_rate``, one row per cluster.

    ``rows`` has ``Start_Lat, Start_Lng, Severity``; repeated rows count. A row is dense when
    ``min_rows`` rows, itself included, lie within ``radius_km``; dense rows near each other form
    a cluster, named by its southernmost, then westernmost one. ``n_accidents`` adds the rows near
    a dense one. Places lie between 85 degrees south and north. Rows without a place are left out.
    """
    cells = Cells(radius_km)
    lat, lng = F.col("lat"), F.col("lng")
    places = rows.where("Start_Lat is not null and Start_Lng is not null").groupBy(F.col("Start_Lat").alias("lat"), F.col("Start_Lng").alias("lng"))
    places = places.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Severity") >= 3).alias("high"))
    cell = cells.own(lat, lng)
    places = places.withColumns({"cell": cell, "quarter": cells.quarter(lat, lng), "sixteenth": cells.quarter(lat, lng, 4)})
    in_cell = F.sum("n").over(Window.partitionBy("cell", "quarter"))
    places = materialise(places.withColumn("full", in_cell >= min_rows).withColumn("node", F.struct("cell", "quarter")))

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        """Rows of ``left`` with each row of ``right`` (lat_b, lng_b, cell, ...) within the radius."""
        met = left.drop("cell").withColumn("cell", F.explode(cells.reached(lat, lng))).join(right.hint("merge"), "cell")
        return met.where(great_circle_km(lat, lng, F.col("lat_b"), F.col("lng_b")) <= radius_km)

    others = places.select("cell", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"), F.col("n").alias("n_b"))
    thin = places.where("not full").select("lat", "lng", "cell")
    counted = beside(thin, others).groupBy("lat", "lng").agg((F.sum("n_b") >= min_rows).alias("crowded"))
    places = places.join(counted.hint("merge"), ["lat", "lng"], "left").withColumn("dense", F.col("full") | F.coalesce("crowded", F.lit(False)))
    places = materialise(places.select("lat", "lng", "n", "high", "cell", "node", "sixteenth", "dense"))
    dense = places.where("dense")

    def ends(points: DataFrame) -> DataFrame:
        return points.select("cell", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"), F.col("node").alias("b"))

    some = dense.groupBy("node", "sixteenth").agg(F.min(F.struct("lat", "lng", "cell")).alias("p")).select("node", "p.*")
    labels = linked_groups(beside(some.withColumnRenamed("node", "a"), ends(some)))

    # Cells next to each other that no chosen rows have linked, directly or through others.
    labelled = materialise(dense.join(labels.hint("merge"), "node"))
    sides = labelled.groupBy("node", "cluster").agg(F.min("lng").alias("west"), F.max("lng").alias("east"), F.min("lat").alias("lat"), F.first("cell").alias("cell"))
    reach = F.array_union(cells.reached(lat, F.col("west")), cells.reached(lat, F.col("east")))
    open_pairs = sides.select(F.col("node").alias("a"), F.col("cluster").alias("cluster_a"), F.explode(reach).alias("cell")).join(sides.select("cell", F.col("node").alias("b"), "cluster").hint("merge"), "cell")
    open_pairs = open_pairs.where("cluster_a < cluster").select("a", "b", "cluster_a", F.col("cluster").alias("cluster_b"))
    one = open_pairs.join(labelled.select(F.col("node").alias("a"), "lat", "lng").hint("merge"), "a")
    two = one.join(ends(labelled).drop("cell").hint("merge"), "b").where(great_circle_km(lat, lng, F.col("lat_b"), F.col("lng_b")) <= radius_km)
    more = materialise(two.select(F.col("cluster_a").alias("a"), F.col("cluster_b").alias("b")).distinct())
    if not more.isEmpty():
        wider = linked_groups(more).toDF("cluster", "wider").hint("merge")
        labels = materialise(labels.join(wider, "cluster", "left").select("node", F.coalesce("wider", "cluster").alias("cluster")))
        labelled = materialise(dense.join(labels.hint("merge"), "node"))

    around = beside(places.where("not dense").select("lat", "lng", "cell", "n", "high"), ends(labelled).join(labels.toDF("b", "cluster").hint("merge"), "b"))
    around = around.select("lat", "lng", "n", "high", "cluster").distinct().withColumn("dense", F.lit(False))
    found = labelled.select("lat", "lng", "n", "high", "cluster", "dense").union(around).groupBy("cluster").agg(
        F.min(F.when(F.col("dense"), F.struct("lat", "lng"))).alias("first"), F.sum(F.when(F.col("dense"), F.col("n"))).alias("n_dense"),
        F.sum("n").alias("n_accidents"), F.sum("high").alias("high"),
    )
    return found.select(F.col("first.lat").alias("first_lat"), F.col("first.lng").alias("first_lng"), "n_dense", "n_accidents", half_up_ratio(F.col("high"), F.col("n_accidents"), 4).alias("high_risk_rate"))
