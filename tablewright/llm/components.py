"""Connected components of a graph given as links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each larger end's smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m")).distinct())


def _over_neighbours(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every
    node with a link. ``links`` has two columns of ids, in any order and direction.

    Two steps alternate until nothing changes; each shortens all paths, so that the
    number of rounds grows with the logarithm of the longest one.
    """
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    def state(table):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = cut_lineage(links, "links")
    before = state(links)
    while before[0]:
        links = cut_lineage(_to_smallest(_over_neighbours(links)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
