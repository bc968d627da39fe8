"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.llm.tables import shared_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a long, b long)``: the smallest node that
    links reach.

    Each round points every node at the smallest node in its neighbourhood and then replaces
    links by links to those minima, which shortens long chains by a constant factor or more.
    Neighbourhoods are only aggregated to a minimum, so a node with very many links is no
    burden to one task. Rounds end when no link changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = shared_checkpoint(both.filter("a != b").distinct())
    nodes = shared_checkpoint(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
    while True:
        lowest = edges.groupBy("a").agg(F.min("b").alias("near")).select(
            F.col("a").alias("node"), F.least("a", "near").alias("target"))
        lowest = shared_checkpoint(lowest)
        # Every node takes the label of the node that its present label points to.
        nodes = shared_checkpoint(
            nodes.join(lowest.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("target", "component").alias("component")))
        ends = edges.join(lowest.select(F.col("node").alias("a"), F.col("target").alias("ta")), "a").join(
            lowest.select(F.col("node").alias("b"), F.col("target").alias("tb")), "b")
        edges = shared_checkpoint(ends.select(F.col("ta").alias("a"), F.col("tb").alias("b")).filter("a != b").distinct())
        if edges.isEmpty():
            return nodes
