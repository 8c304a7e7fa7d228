"""Connected components of a link table, by alternating star contractions.

Each pass links every node to the smallest id among its neighbours (first the
larger neighbours, then the smaller ones), so a group of any shape shrinks to a
star around its smallest member in a logarithmic number of passes. The passes end
once every group is a star; no links reach the driver, and every pass starts from
a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two long columns ``a`` and ``b``. Returns (node,
    component) for every node that reaches a smaller one; component is the
    smallest id reachable, which has no row of its own. Repeated, reversed, null and self links are harmless."""
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = stored(edges, "links")
    while not _all_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only links to larger ones."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up + down > 1 and up > 0").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
