"""Connected components of a large graph by alternating star operations.

Every step is a grouped minimum and a join, both keyed by node.  A hub that
holds a large share of all links is combined before the shuffle and split by
the adaptive join, and no node's neighbours are ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_smallest_neighbour(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours to the smallest of them."""
    lowest = _smallest_neighbour(links)
    moved = links.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.union(lowest.select("u", F.col("m").alias("v")))
            .where("u > v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (a, b) that are not the smallest of their component.

    Returns (id, component), component being the smallest node reachable.
    Nodes that are absent from the result are their own component.  Loops and
    null ends are ignored.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = mark
        links = stored(_small_star(_large_star(links)), "links")
