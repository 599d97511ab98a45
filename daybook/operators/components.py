"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.store import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, root.

    ``links`` has two columns of nodes: numbers, or text in the order of its bytes. Alternating star contraction:
    each round points every node's neighbours at the smallest of them, first
    those above the node and then those below, until only stars are left. That
    takes about the logarithm of the longest chain in rounds, and no node's
    neighbours are ever gathered into one row. Each round is checkpointed.
    """
    links = links.toDF("a", "b")
    stars = checkpointed(_pointing_down(links))
    state = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select("b", F.least("a", "low").alias("low")).toDF("a", "b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).unionByName(joined.select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = checkpointed(_pointing_down(small))
        before, state = state, _fingerprint(stars)
        if before == state:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
