"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` is connected to: ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and links from a
    node to itself do not matter.  Nodes without links to others are not returned.

    Every round re-hangs the neighbours of each node under its smallest neighbour, first
    the larger ones, then the smaller ones, until each component is a star around its
    smallest node.  The number of rounds grows with the logarithm of a component's
    size, and no round makes more links than there were.  Smallest neighbours are found
    by aggregation, so a node with very many neighbours is no burden to a single task.
    They are joined without broadcasts, so that no list of nodes has to fit the driver.
    Each round is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        larger = both.where("b > a").join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("top"))
        links = stored(larger.join(smallest.hint("merge"), "a").where("b <> top")
                       .select(F.col("b").alias("a"), F.col("top").alias("b"))
                       .union(smallest.select("a", "top")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
