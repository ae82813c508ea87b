"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import reuse


def _towards_least(links: DataFrame) -> DataFrame:
    """Each (node, other) with the least neighbour of node; hubs are aggregated before they are joined back."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns node, other) but the roots themselves.

    The root is the least node of a component. Rounds alternate between linking the larger
    and the smaller neighbours of every node to its least one, until every component is a
    star; their number grows with the logarithm of the longest path. Each round is written
    to the shared folder, so a lost executor costs one round at most.
    """
    links = reuse(links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_towards_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        smaller = _towards_least(larger)
        links = reuse(smaller.select("node", F.col("least").alias("other"))
                      .union(smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).head()
        if now == before:
            return links.select("node", F.col("other").alias("root"))
        before = now
