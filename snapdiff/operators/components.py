"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("u"), F.col("root").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("root"))
    moved = down.join(least, "node").where("other <> root").select(F.col("other").alias("u"), F.col("root").alias("v"))
    return moved.union(least.select("node", "root")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has two columns of one orderable type; a link counts in both
    directions, and links of a node with itself or with NULL are ignored. Returns
    ``node`` and ``root``, one row for every linked node that isn't the root itself.

    Two alternating steps shrink every component to a star. Each step joins and
    groups the links, so no component has to fit into one task, and each round
    is cut from the lineage in the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    u, v = links.columns
    edges = (links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
             .where("u <> v").distinct().checkpoint())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.toDF("node", "root")
        state = seen
        edges = _small_star(_large_star(edges)).checkpoint()
