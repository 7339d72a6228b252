"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.llm.common import keep


def connected(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of links (a, b: long).

    Alternates large-star and small-star steps, which keep the components and shorten all paths until
    each node hangs on the smallest one. Rounds grow with the logarithm of the longest path. Each round
    is written to the shared folder. Joins are shuffled, so no table of nodes passes through the driver. Nulls and links of a node to itself say nothing and are ignored.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link each node's larger (or else its other) neighbours to the smallest node around it."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = pairs.join(least.hint("merge"), "u")
        if larger:
            out = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.where("a != b").distinct()

    def signature(now: DataFrame) -> tuple:
        return tuple(now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    now = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    was, sign = None, signature(now)
    while was != sign and sign[0]:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        down = star(both, larger=True)
        now = keep(star(down.select(F.col("a").alias("u"), F.col("b").alias("v")), larger=False), "links")
        was, sign = sign, signature(now)
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
