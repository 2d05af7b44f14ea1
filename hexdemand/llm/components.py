"""Connected components of an edge list, computed within a task or across the cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
)

from hexdemand.llm.groups import skew_join_groups
from hexdemand.sources.scratch import stage


class SpanningForest:
    """A union-find structure that reduces a task's graph to fewer edges than it has nodes."""

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disconnected := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disconnected]]
            right = self.roots[right[disconnected]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_components(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id reachable from each row's ``id``, itself included.

    `links` is an edge list with columns ``id`` and ``other``. In each iteration, every node takes
    its smallest neighbour as parent. The edge to that parent is redirected to the grandparent, and
    every other edge to the parents of its endpoints, which halves long paths. The algorithm
    converges when every component is a star graph.

    Each iteration is staged, so it survives executor loss. Parents come from a partial aggregate,
    and those of high-degree nodes are broadcast, so no task collects all the edges of one node.
    """
    edges = _stage_canonical_edges(links, col("id"), col("other"))
    while (nodes := _nodes(edges)).filter("parent < id AND n_edges > 1").count():
        for endpoint in ("high", "low"):
            parents = nodes.selectExpr(
                f"id AS {endpoint}", f"parent AS above_{endpoint}", "n_edges"
            )
            edges = skew_join_groups(edges, parents, [endpoint], "n_edges").drop(
                "n_edges"
            )
        new_endpoint = expr("if(low = above_high, high, above_high)")
        edges = _stage_canonical_edges(edges, new_endpoint, col("above_low"))
    labelled_df = df.join(
        nodes.selectExpr("id", "parent AS component_id"), "id", "left"
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", "id"))


def _stage_canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return stage(df.select(*endpoints).filter("high > low").distinct(), "edges")


def _nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and ``parent``: the minimum id of the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("id"), "low")
    nodes = endpoints.groupBy("id").agg(
        F.min("low").alias("parent"), count("*").alias("n_edges")
    )
    return stage(nodes, "nodes")
