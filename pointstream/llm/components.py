"""Connected components of a large undirected graph.

Alternating stars: every node links its larger neighbours, then its smaller
ones, to the smallest node that it knows, until each component is a star
around its smallest node.  The number of rounds grows with the logarithm of
the component size.  No component is gathered in one place; two numbers a
round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.session import materialize


# Spark splits a node with very many links in a join only if neither side is
# aggregated in the same stage, so both sides are written first.

def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("_min"))
    least = materialize(least.select("low", F.least("low", "_min").alias("_min")), "least")
    return edges.join(least, "low").select("high", F.col("_min").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = materialize(edges.groupBy("high").agg(F.min("low").alias("_min")), "least")
    moved = edges.join(least, "high").filter("low != _min").select(
        F.col("low").alias("high"), F.col("_min").alias("low"))
    return moved.union(least.select("high", F.col("_min").alias("low")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with a link, where ``component`` is
    the smallest node that can be reached.  Links may repeat and come in
    either direction; links from a node to itself or to null don't count."""
    edges = materialize(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)),
                            F.bit_xor(F.xxhash64("high", "low"))).first())

    before = state(edges)
    while before[0]:
        edges = materialize(_small_star(materialize(_large_star(edges), "stars")).distinct(), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").distinct())
