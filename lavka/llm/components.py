"""Connected components of an undirected graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavka.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``: long); the component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then each node links itself and its smaller neighbours to the smallest of
    them. Every step is a grouped minimum and a join, so no component is gathered anywhere,
    and the number of steps grows with the logarithm of the longest path. Loops and repeated
    edges do no harm.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        links = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a")
        links = stored(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    # Now every link leads from a node to the smallest of its component.
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links, with practical certainty."""
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(hashed, 16)), F.bit_xor(hashed)).first())
