"""Connected components of large graphs, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import Steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with edges (``a``, ``b``): a row (``id``,
    ``component``) for each node that isn't the smallest of its component, which
    names it.

    Each step links neighbours to the smallest node known around them.  That
    keeps the number of edges, needs only minima per node, and ends after a
    number of steps that grows with the logarithm of the graph."""
    steps, turn = Steps(edges.sparkSession), 0
    links = steps.store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links-0")
    before = None
    while True:
        # Large star: neighbours above a node go to the smallest node around it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and its neighbours below go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        turn += 1
        links = steps.store(small.where("a > b").distinct(), f"links-{turn}")
        steps.remove(f"links-{turn - 1}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
