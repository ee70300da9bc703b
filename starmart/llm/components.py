"""Connected components of a graph, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach, itself included, as
    (``node``, ``component``). Nodes without links to others have no row.

    Each step links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until nothing changes. The number of steps grows
    with the logarithm of the graph's size, and every step is written out.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("low", "high")).toDF("u", "v")
        else:
            edges = edges.toDF("u", "v")
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        least = least.select("u", F.least("u", "least").alias("least"))
        found = edges.join(least, "u")
        if larger:
            return found.where(F.col("v") > F.col("u")).select(
                F.col("v").alias("high"), F.col("least").alias("low")).distinct()
        return found.select(F.col("v").alias("high"), F.col("least").alias("low")).union(
            least.toDF("high", "low")).where("high != low").distinct()

    edges = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where("high != low").distinct(), "component-links")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        mark = seen
        edges = materialize(star(star(edges, True), False), "component-links")
