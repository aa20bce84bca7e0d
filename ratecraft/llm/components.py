"""Connected components of a link table, with Spark joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import stash


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that is not the smallest itself.

    Links are rewired until each node points at the smallest of its component:
    first the larger neighbours of a node to its smallest neighbour, then the
    smaller ones.  Both steps are a grouped minimum joined back, so a node with
    very many links is no single task's work.  Links with a null end, or of a
    node with itself, are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where(F.col(a) != F.col(b)).distinct()
    edges, seen = stash(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy(F.col("v").alias("x")).agg(F.least("x", F.min("u")).alias("m"))
        large = both.join(least, F.col("v") == F.col("x")).where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"))
        small = large.join(least, F.col("v") == F.col("x")).where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stash(small.unionByName(least.toDF("v", "u")).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == seen:
            return edges.toDF("node", "component")
        seen = now
