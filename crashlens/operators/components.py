"""Connected components of a large graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.tables import stage


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the edges, to see whether a step changed them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest id of each linked node's component: columns node and root.

    Each step points the larger neighbours of every node, then its smaller
    ones, at the smallest id around it. Components become stars after a
    number of steps that grows with the logarithm of their size; then nothing changes any more.
    Nodes without links, and roots themselves, give no row.
    """
    edges = stage(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")) \
            .union(edges.select(F.col("low"), F.col("high")))
        least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        large = stage(large, "links")
        low = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(low, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = stage(small.where("high != low").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
