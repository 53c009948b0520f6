"""Connected components of a graph held as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), the component being its smallest node.

    Alternates two steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to the smallest of them.
    Both need only a minimum per node, which is aggregated before it is
    joined back, so the links of a node with very many neighbours can be
    spread over tasks.
    """
    links = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    size = _measure(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _with_smallest(both).select("a", "b", F.least("m", "a").alias("m"))
        large = least.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = _with_smallest(large.distinct())
        # A node keeps its link to the smallest neighbour, and its other neighbours get one too.
        small = smallest.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.*").where("a != b").distinct(), "links")
        now = _measure(links)
        if now == size:
            break
        size = now
    # Every remaining link leads straight to its component's smallest node.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``m``, the smallest b of their a."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")


def _measure(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
