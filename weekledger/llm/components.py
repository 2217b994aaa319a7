"""Connected components: a local version for bounded edge lists, and a distributed version for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from weekledger.llm.frames import MaterializeFn, salted_join


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and the smallest id reachable from each. These pairs preserve the edges' connectivity."""
    ids, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids, ids[roots]


def connected_components(edges: DataFrame, save: MaterializeFn) -> DataFrame:
    """Return ``id`` and ``root``, the smallest id in its component, for every non-root node.

    ``edges`` has two id columns. A node's parent is the smallest of its neighbours with a lower id. Each iteration
    redirects parent edges to the grandparent and all other edges to their endpoints' parents, until every component is
    a star. The edge count never grows, paths halve each iteration, and high-degree nodes are salted across tasks.
    """
    edges = save(_canonicalize_edges(edges, *(col(name) for name in edges.columns)))
    while True:
        endpoints = edges.select("id", col("root").alias("parent")).union(
            edges.select("root", lit(None))
        )
        nodes = save(
            endpoints.groupBy("id").agg(
                F.min("parent").alias("parent"), count("*").alias("size")
            )
        )
        if nodes.where("parent IS NOT NULL AND size > 1").isEmpty():
            return edges
        root_parents = nodes.select(
            col("id").alias("root"),
            coalesce("parent", "id").alias("above_root"),
            "size",
        )
        edges_with_parents = salted_join(
            salted_join(edges, nodes, ["id"], "root").drop("size"),
            root_parents,
            ["root"],
            "id",
        )
        new_src = when(col("root") == col("parent"), col("id")).otherwise(col("parent"))
        edges = save(
            _canonicalize_edges(edges_with_parents, new_src, col("above_root"))
        )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("id"), least(src, dst).alias("root")
    return df.where(src != dst).select(*endpoints).distinct()
