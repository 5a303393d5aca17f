"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdledger.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b: long); component is the smallest node.

    Alternating star contraction: every node hangs its larger, then its smaller
    neighbours on the smallest one it knows, until nothing changes. The links stay
    distributed, and a node's neighbours are never gathered in one row.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).groupBy("node").agg(F.min("component").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(below.select("a", "m")).where("a != b").distinct().checkpoint()
