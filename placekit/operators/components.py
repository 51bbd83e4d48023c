"""Connected components of a graph stored as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node that each linked node can reach.

    links has long columns a and b; a link to oneself, a null end and a repeated
    link change nothing. Returns (node, component), one row per node with a link
    to another; no links give no rows.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Each step is
    a partially aggregated minimum and a join, so a node with a third of all links
    costs one row per task. `store` writes every step and reads it back; only
    a count and a checksum reach the driver.
    """
    edges = store(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                  .distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        ways = edges.union(edges.select("low", "node"))
        lowest = (ways.groupBy("node").agg(F.min("low").alias("lowest"))
                  .select("node", F.least("node", "lowest").alias("lowest")))
        up = (ways.where("low > node").join(lowest, "node")
              .select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct())
        lowest = up.groupBy("node").agg(F.min("low").alias("lowest"))
        down = (up.join(lowest, "node").where("low <> lowest")
                .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
        edges = store(down.union(lowest.select("node", "lowest")).distinct())
        before, now = now, _fingerprint(edges)
    return edges.select("node", F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
