"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a``, ``b``).

    Each round hooks all neighbours of a node to the smallest one around it,
    first the larger neighbours, then the smaller ones, until every component
    is a star around its smallest node.  The number of edges never grows, a
    node's neighbours are never gathered in one place, and every round starts
    from stored files.
    """
    def hook(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = both.join(least, F.col("a") == F.col("centre"))
        if larger:
            hooked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            hooked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("centre", "least"))
        return hooked.where(F.col("a") != F.col("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = saved(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "components")
    before, now = None, state(current)
    while now != before:
        current = saved(hook(hook(current, larger=True), larger=False), "components")
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b")).distinct()
