"""Iterative computations over links between nodes; every step's result is stored in the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.sources.tables import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point a node's neighbours at the smallest of them, first the larger ones, then the smaller ones."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    links = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches; links work both ways.

    ``links`` has two columns of one orderable type, ``node`` and ``root``.
    Chains shorten by a factor each round, so long ones take few rounds. Nodes
    that reach no smaller one are left out. Columns: node, root.
    """
    larger, smaller = F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    links = materialize(links.where("node <> root").select(larger, smaller).distinct())
    while True:
        shorter = materialize(_to_smallest(links))
        if shorter.count() == links.count() and shorter.join(links, ["node", "root"], "left_anti").isEmpty():
            return shorter
        links = shorter


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """How often a walk along links meets each node, when it restarts anywhere with chance 1 - ``damping``.

    ``links`` has distinct rows (``sender``, ``recipient``). A walk also restarts
    at nodes that send nothing. A step passes on every node's influence along
    its links and spreads what is left evenly. It is the exact answer once all
    nodes lack the same amount before spreading; if those amounts lie within
    ``tolerance`` of their mean, each value is within twice that of the exact
    one, relative. The values sum to 1. Columns: node, influence.
    """
    links = materialize(links)
    ends = F.explode(F.array(F.struct(F.col("sender").alias("node"), F.lit(1).alias("sent")), F.struct(F.col("recipient").alias("node"), F.lit(0).alias("sent"))))
    nodes = materialize(links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.sent").alias("links")))
    state = nodes.withColumn("influence", F.lit(1.0 / max(nodes.count(), 1)))
    while True:
        share = state.select(F.col("node").alias("sender"), (damping * F.col("influence") / F.col("links")).alias("received")).where("links > 0")
        received = links.join(share, "sender").select(F.col("recipient").alias("node"), "received")
        step = materialize(
            state.withColumn("received", F.lit(0.0)).unionByName(received, allowMissingColumns=True)
            .groupBy("node").agg(F.max("links").alias("links"), F.max("influence").alias("influence"), F.sum("received").alias("received"))
        )
        lack = F.col("influence") - F.col("received")
        least, mean, most = step.agg(F.min(lack), F.avg(lack), F.max(lack)).first()
        if mean is None:
            return step.select("node", "influence")
        state = step.select("node", "links", (F.col("received") + F.lit(mean)).alias("influence"))
        if max(most - mean, mean - least) <= tolerance * mean:
            return state.select("node", "influence")
