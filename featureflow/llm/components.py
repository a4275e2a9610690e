"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.session import materialise


def _neighbours_to_least(links: DataFrame) -> DataFrame:
    """Tie every node's greater neighbours to the least node among it and its neighbours."""
    both = links.union(links.select("parent", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
    return both.where("parent > node").join(least, "node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))


def _parents_to_least(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of these."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = links.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to through any chain.

    ``links`` has the two ends of each link, of one sortable type, in any order; a node
    without links doesn't appear. Two steps alternate until nothing changes, which takes a
    number of passes that grows with the logarithm of the longest chain, not its length.
    No step gathers a node's neighbours: the least one is a partial aggregate that is joined
    back to the links, so a node with very many links is spread over many tasks.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialise(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()) != before:
        before = state
        links = materialise(_parents_to_least(_neighbours_to_least(links).distinct()).distinct())
    return links.withColumnRenamed("parent", "root")
