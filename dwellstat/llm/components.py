"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has the long columns ``a`` and ``b``.  Alternates the large-star and
    small-star steps until every node links straight to its component's smallest
    node: the number of rounds grows with the logarithm of the graph's size, and
    the number of links never grows.  Each round is checkpointed, so a lost
    executor repeats at most one.  Returns ``node`` and ``component``; nodes
    without a link are left out.
    """
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        low = _smallest_neighbour(down)
        small = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(low.select("a", F.col("low").alias("b"))).where("a != b").distinct().checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
