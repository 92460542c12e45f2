"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``) to the smallest node of its component.

    Returns ``node`` and ``component``. Every round links each node's neighbours to the smallest
    one in reach, first those above the node, then those below, which ends after a number of
    rounds that grows with the logarithm of the largest component. A node's neighbours are never
    gathered in one place: the smallest is found by aggregation and joined back. Each round is
    written to the shared checkpoint folder. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        raised = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        raised = raised.distinct().checkpoint()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        below = raised.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = below.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct().checkpoint()
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
