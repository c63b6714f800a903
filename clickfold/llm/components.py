"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    In each pass every node joins its neighbour of lowest rank, where ranks
    are hashes that change with the pass, and links are drawn anew between the
    joined nodes. This leaves a fixed share of the nodes of any graph, long
    chains included, so passes grow with the logarithm of the largest component.
    """
    both = links.where("a != b").select("a", "b").unionAll(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges, owner, turn = stored(both.distinct(), "links"), None, 0
    nodes = edges.select(F.col("a").alias("id")).distinct()
    while not edges.isEmpty():
        rank = lambda column: F.struct(F.xxhash64(F.lit(turn), column), column.alias("id"))
        joined = stored(edges.groupBy("a").agg(F.least(F.min(rank(F.col("b"))), rank(F.col("a")))["id"].alias("to")), "joined-nodes")
        start = nodes.select("id", F.col("id").alias("at")) if owner is None else owner
        owner = stored(start.join(joined, start["at"] == joined["a"], "left").select("id", F.coalesce("to", "at").alias("at")), "node-owners")
        first = edges.join(joined, "a").select(F.col("to").alias("from_node"), "b")
        drawn = first.join(joined.select(F.col("a").alias("b"), F.col("to").alias("to_node")), "b")
        edges = stored(drawn.where("from_node != to_node").select(F.col("from_node").alias("a"), F.col("to_node").alias("b")).distinct(), "links")
        turn += 1
    if owner is None:
        return nodes.select("id", F.col("id").alias("component"))
    names = stored(owner.groupBy("at").agg(F.min("id").alias("component")), "component-names")
    return owner.join(names, "at").select("id", "component")
