"""Connected components of a large graph by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the columns ``a`` and ``b`` of ``links``; the component is
    the smallest id that can be reached.

    Each round ties the greater neighbours of every node, then the smaller ones, to the smallest
    neighbour. Chains halve, so few rounds are needed, and each one is stored for the next.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        greater = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b")).distinct()
        least = greater.groupBy("a").agg(F.min("b").alias("m"))
        tied = greater.join(least, "a")
        edges = stored(tied.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
                       .unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
