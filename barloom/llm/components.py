"""Connected components: a local pass to reduce each task's edges, and a distributed pass for the final result."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.llm.shuffles import salted_left_join, staged
from barloom.sources.scratch import release


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edges are pairs of indices into ``nodes``."""
    unique_nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src = ranks[src]
    dst = ranks[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return unique_nodes[roots[ranks]]


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its component's smallest node (``root``) and smallest ``id`` (``component``).

    ``nodes_df`` maps each ``node`` to its ``id``. Sharing an id does not connect two nodes.
    """
    roots_df = connected_components(edges_df)
    members_df = roots_df.toDF("node", "root").union(
        roots_df.selectExpr("component AS node", "component AS root").distinct()
    )
    labels_df = (
        members_df.join(nodes_df.select("node", "id"), "node")
        .groupBy("root")
        .agg(F.min("id").alias("component"))
    )
    components_df = staged(
        salted_left_join(members_df, labels_df, "root", col("node")), "components"
    )
    release(roots_df)
    return components_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node reachable from it.

    ``edges_df`` has the columns ``node`` and ``other``; self-loops, duplicates and edges with a null end are ignored.

    In each iteration a node takes its smallest neighbour as its parent. The edge to the parent is then redirected to
    the grandparent (pointer jumping), and every other edge to the parents of its endpoints. The edge count never grows,
    and a chain of any length converges in a logarithmic number of iterations. Both joins read materialized tables, so
    Spark broadcasts the parents only if they are few, and otherwise splits the skewed partition of a high-degree node.
    """
    oriented_df = edges_df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges_df = staged(oriented_df.distinct(), "links")
    while True:
        parents_df = staged(
            edges_df.groupBy("node").agg(F.min("other").alias("component")), "parents"
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("other", "above"), "other", "left"
        )
        redirected_df = joined_df.selectExpr(
            "if(other = component, node, component) AS one",
            "coalesce(above, other) AS two",
            "other != component OR above IS NOT NULL AS moved",
        )
        endpoint_exprs = ("greatest(one, two) AS node", "least(one, two) AS other")
        next_edges_df = redirected_df.filter("one != two").selectExpr(
            *endpoint_exprs, "moved"
        )
        next_edges_df = staged(next_edges_df, "links")
        release(edges_df)
        if next_edges_df.filter("moved").count() == 0:
            release(next_edges_df)
            return parents_df
        release(parents_df)
        edges_df = next_edges_df
