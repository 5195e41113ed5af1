"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.storage import materialise, small_side


#: Links that one task takes at a time. Every task of a shuffle writes files of its own, so few links stay in few tasks.
TASK_LINKS = 1 << 16


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    Alternates two steps until the links stop changing: each node hands its larger neighbours
    its smallest neighbour, then its smaller ones. Links become stars around the smallest
    node, in a number of rounds that grows with the logarithm of the longest path. A node's
    links are never gathered in one place: the smallest is an aggregate and the rest a join,
    which adaptive execution splits where one node has very many. Links with a null end and
    links of a node to itself are ignored. Components found before can be given as links
    together with new ones, which saves rounds.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = materialise(links.where(links[2]).select("high", "low").distinct())
    before = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        links = links.coalesce(1 + size[0] // TASK_LINKS)
        if size == before or not size[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = size
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = small_side(both.groupBy("node").agg(F.min("next").alias("least")), rows=2 * size[0])
        outward = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.least("least", "node").alias("low")).distinct()
        least = small_side(outward.groupBy("high").agg(F.min("low").alias("least")), rows=size[0])
        inward = outward.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = materialise(inward.union(least.select("high", "least")).distinct())
