"""Connected components of links between documents, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.columns import Steps


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node that it reaches) for all linked nodes but
    the roots themselves. `links` has columns a and b of one ordered type.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. Rounds grow with the
    logarithm of the longest chain, and no step gathers the neighbours of a node."""
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    steps, done = Steps(links.sparkSession), 0
    links = steps.store("0", links.filter("a != b").select(high, low).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = steps.store(str(done + 1), smaller.union(smallest).distinct())
        steps.drop(str(done))
        done += 1
