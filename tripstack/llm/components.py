"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.session import checkpointed


def _point_down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _attach_larger(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    handed = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return handed.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b) that isn't the root itself.

    The root is the smallest node of the component. Each round shortens
    paths, and the number of rounds grows with the logarithm of the number of
    nodes. Rounds are checkpointed to the shared folder, so lost executors
    don't repeat earlier ones. Links of a node with itself and repeated links
    change nothing; without links the result is empty.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = _point_down(links).transform(checkpointed)
    before, now = None, state(links)
    while now[0] and before != now:
        links = _attach_smaller(_attach_larger(links)).transform(checkpointed)
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
