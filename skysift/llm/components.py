"""Connected components of document graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from skysift.storage.workspace import Workspace


def connected_components(pairs: DataFrame, ws: Workspace) -> DataFrame:
    """Map each non-root ``doc_id`` in the graph to ``root``, the smallest id in its component.

    ``pairs`` is an undirected edge list with the same two columns. Alternating large-star and
    small-star steps (Kiveris et al., 2014) reduce each component to a star. Each step is a min
    aggregation and a join, so a high-degree node's neighbours are never collected in one task.
    """
    edges = ws.store(_canonical_edges(pairs, "doc_id", "root"), "edges")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, ws), ws)
    return edges


def _canonical_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("doc_id"), least(
        src_col, dst_col
    ).alias("root")
    return pairs.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame, ws: Workspace) -> DataFrame:
    return ws.store(
        edges.groupBy("doc_id").agg(F.min("root").alias("lowest")), "lowest"
    )


def _large_star(edges: DataFrame, ws: Workspace) -> DataFrame:
    min_neighbours = _min_neighbours(edges, ws).withColumnRenamed("doc_id", "root")
    updated_edges = edges.join(min_neighbours, "root", "left").withColumn(
        "root", coalesce("lowest", "root")
    )
    return ws.store(_canonical_edges(updated_edges, "doc_id", "root"), "edges")


def _small_star(edges: DataFrame, ws: Workspace) -> DataFrame:
    node_to_relink = when(col("root") == col("lowest"), col("doc_id")).otherwise(
        col("root")
    )
    updated_edges = edges.join(_min_neighbours(edges, ws), "doc_id").withColumn(
        "mover", node_to_relink
    )
    return ws.store(_canonical_edges(updated_edges, "mover", "lowest"), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "doc_id")).alias("is_leaf", "node")
    )
    is_inner = (F.max("is_leaf") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component.

    The adjacency matrix must be symmetric with a true diagonal.
    """
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, len(adjacency)).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
