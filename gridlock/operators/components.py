"""Connected components of an edge DataFrame by alternating stars.

Each edge points from its larger to its smaller end. A round first moves every
edge from its smaller end to that end's least neighbour (large star), then joins
all smaller neighbours of a node to the least of them (small star). Both keep
what is connected, and long chains shrink geometrically to stars around the
least node. Edges are checkpointed every round, so lineage stays short and a lost
executor never replays earlier rounds. Rounds go on until only stars are left;
whether that is so is all the Spark driver sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the least node id of the node's component.

    `nodes` has a long column `node`; `edges` has long columns `src`, `dst`
    (undirected, repeats and loops allowed), whose ends are all in `nodes`.
    """
    links = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    links = cut_lineage(links.where("high != low").distinct())
    while not _only_stars(links):
        links = cut_lineage(_small_star(_large_star(links)).distinct())
    return nodes.select("node").distinct().join(links, F.col("node") == F.col("high"), "left").select("node", F.coalesce("low", "node").alias("component"))


def _only_stars(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour and no larger ones, or the other way round."""
    ends = links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")), F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))).alias("end"))
    roles = ends.groupBy("end.node").agg(F.sum("end.up").alias("smaller"), F.count("*").alias("all"))
    return roles.agg(F.max(F.expr("smaller > 0 and all > 1"))).first()[0] is not True


def _large_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return links.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    ends = links.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return ends.where("high != low")
