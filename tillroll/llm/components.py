"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to.

    ``edges`` has the columns ``a`` and ``b``; nodes without an edge to
    another node are left out. Each turn links every node's larger neighbours,
    then its smaller ones, to the smallest neighbour, so each component
    shrinks to a star in a number of turns that grows with the logarithm of
    its size. Neighbours are never gathered in one place: a turn is two
    aggregations and two joins.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = stored(links, "links")
    state = None
    while (now := _state(links)) != state:
        state = now
        if not state[0]:
            break
        links = stored(_link_smaller(_link_larger(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())


def _state(links: DataFrame) -> tuple:
    """A count and checksum that stay the same once nothing changes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of it and its neighbours."""
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    larger = links.select(F.col("low").alias("node"), F.col("high").alias("neighbour"))
    # A node without smaller neighbours is itself the smallest.
    moved = larger.join(smallest, "node", "left").select(F.col("neighbour").alias("high"), F.coalesce("least", "node").alias("low"))
    return moved.distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()
