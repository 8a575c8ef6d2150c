"""Connected components over edges that tasks have already reduced to star graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tillhouse.llm.corpus import store
from tillhouse.operators.joins import aggregate_by_key


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest one connected by edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while True:
        roots_differ = roots[src] != roots[dst]
        if not roots_differ.any():
            return roots
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Only edges with `parent` < `node` are used, and roots have no output row. In each iteration, a
    node keeps only its smallest parent, links its other parents to that one, and shortcuts to its
    grandparent (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components").
    The edge count never grows, overlapping stars converge in one or two iterations, and each
    iteration halves the length of a chain.
    """
    edges = store(edges.filter("parent < node").select("node", "parent").distinct())
    while True:
        min_parents = aggregate_by_key(edges, "node", F.min("parent"))
        joined_edges = edges.join(min_parents.toDF("node", "least"), "node").join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        updated_edges = joined_edges.selectExpr(
            "if(parent = least, node, parent) AS node",
            "if(parent = least, coalesce(grandparent, parent), least) AS parent",
            "parent != least OR grandparent IS NOT NULL AS moved",
        )
        edges = store(
            updated_edges.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("parent").alias("root"))
        edges = edges.drop("moved")
