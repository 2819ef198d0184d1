"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type. Nodes
    without an edge to another node do not appear.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Chains
    halve in length with each round, so even long ones end after a few, and
    each round's edges are stored, which keeps the lineage short.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))

        least = large.groupBy("a").agg(F.min("b").alias("root"))
        handed = large.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(handed.unionByName(least.withColumnRenamed("root", "b")).distinct())

        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
