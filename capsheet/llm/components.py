"""Connected components of a graph of links, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from capsheet.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").min("other").toDF("node", "least")
    return both.where("other > node").join(least, "node").selectExpr("other AS a", "least(node, least) AS b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").min("b").toDF("a", "least")
    joined = edges.join(least, "a")
    return joined.selectExpr("b AS a", "least AS b").where("a != b").union(joined.selectExpr("a", "least AS b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two bigint columns); a component is named
    by its smallest node. Nulls and links of a node to itself are left out."""
    edges = stored(links.toDF("a", "b").where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while (state := edges.selectExpr("count(*)", "bit_xor(xxhash64(a, b))").first()) != before:
        before = state
        edges = stored(_small_star(_large_star(edges)))
    return edges.toDF("node", "component").union(edges.selectExpr("b", "b").distinct())
