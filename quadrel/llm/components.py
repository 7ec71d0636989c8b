"""Connected components: a distributed algorithm and an in-memory union-find for use within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.scaling import broadcast_if_small, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    The smallest node itself has no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star. The number of iterations is polylogarithmic in the size of the largest component. Neither
    step increases the edge count, and high-degree nodes only pass through partial aggregations or skewed joins that
    adaptive query execution can split. Each iteration is written to the shared checkpoint directory, so losing an
    executor requires recomputing at most one step.
    """
    edges = stage(edges.distinct(), "links")
    while True:
        nodes = stage(_neighbourhoods(edges), "neighbourhoods")
        n_nodes, n_unconverged = nodes.agg(
            F.count("*"), F.count_if("unsettled")
        ).first()
        if not n_unconverged:
            return edges
        min_neighbours = broadcast_if_small(
            nodes.select(F.col("node").alias("root"), "lowest"), n_nodes
        )
        large_stars = edges.join(min_neighbours, "root").select(
            "node", F.col("lowest").alias("root")
        )
        min_neighbours = stage(
            large_stars.groupBy("node").agg(F.min("root").alias("lowest")),
            "lowest-roots",
        )
        small_stars = large_stars.join(
            broadcast_if_small(min_neighbours, n_nodes), "node"
        ).selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        edges = stage(small_stars.distinct(), "links")


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's `lowest` neighbour, including itself, and flag nodes that are not star centres or leaves."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes.selectExpr(
        "node", "lowest", "lowest < node AND degree > 1 AS unsettled"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps every element to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
