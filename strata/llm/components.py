"""Connected components of a link table, found by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as rows (node, component).

    ``links`` has integer columns ``a`` and ``b``.  Each round hangs a node's
    neighbours under the smallest of them, first those above the node, then those
    below it; stars grow until nothing moves.  Groups are combined before they are
    shuffled, and a node with very many links is an ordinary skewed join key.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter(
        "high > low").distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next")))
        roots = both.groupBy("node").agg(F.least("node", F.min("next")).alias("root"))
        large = (both.filter("next > node").join(roots, "node")
                 .select(F.col("next").alias("high"), F.col("root").alias("low")).distinct())
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots, "high")
        edges = (small.select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .unionByName(small.select("high", F.col("root").alias("low")))
                 .filter("high > low").distinct().checkpoint())
        # The edges are stars once no node is both above and below another.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
