"""Approximate nearest neighbour search by inner product, using a pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, and each shard's graph is built in
one task. Queries are partitioned into blocks. Each block is searched against each shard, the
candidates are scored exactly, and Spark selects the top k across shards.

Vectors are ignored if they are null, empty or zero, contain a null or non-finite component, or have
a null id. Only vectors of the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    forall,
    pmod,
    row_number,
    xxhash64,
)

from skysift.llm.arrays import concat_ranges, prefix_sums
from skysift.llm.pruned_graph import Graph, GraphSettings, build_graph
from skysift.llm.texts import lists
from skysift.operators.joins import broadcast_if_small
from skysift.sources.dataset import read_table
from skysift.storage.scratch import materialize

_NODES_SCHEMA = """
    dimensions int, shard long, node long, vec_ids array<long>, embedding array<double>,
    edges array<int>, is_entry boolean
"""
_QUERIES_PER_BLOCK = 8192
_QUERY_BATCH_SIZE = 256


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build and materialize the graph index over ``vec_id`` and ``embedding``, one row per node.

    Identical vectors within a shard are deduplicated into one node that lists all their ids.
    """

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _embedding_matrix(shard), axis=0, return_inverse=True
        )
        node_ids, vec_ids = np.unique(
            np.column_stack([node_ids, shard["vec_id"].to_numpy()]), axis=0
        ).T
        graph = build_graph(unique_vectors, settings)
        nodes = np.arange(len(unique_vectors))
        edges = graph.edges[nodes].astype(np.int32)
        edge_mask = edges != graph.none
        columns = {
            "dimensions": pa.repeat(key[0], len(nodes)),
            "shard": pa.repeat(key[1], len(nodes)),
            "node": nodes,
            "vec_ids": lists(vec_ids, prefix_sums(np.bincount(node_ids))),
            "embedding": lists(
                unique_vectors.ravel(),
                np.arange(len(nodes) + 1) * unique_vectors.shape[1],
            ),
            "edges": lists(edges[edge_mask], prefix_sums(edge_mask.sum(axis=1))),
            "is_entry": np.isin(nodes, graph.entries),
        }
        return pa.table(columns)

    shards = _partition_vectors(vectors, settings.shard_size, "shard").groupBy(
        "dimensions", "shard"
    )
    return materialize(shards.applyInArrow(build_shard, _NODES_SCHEMA), "vector-index")


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 96
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. A
    query's own ``vec_id`` is excluded, and all candidates are returned if there are fewer than
    ``k``. Duplicate ids keep their highest score. A wider beam is slower but improves recall.
    """

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        vectors = _embedding_matrix(nodes)
        query_vectors = _embedding_matrix(block)
        graph = _load_graph(nodes, vectors)
        query_ids = block["vec_id"].to_numpy()
        # Take k + 1 ids per node, since the query's own id may be among them.
        node_vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
        results = []
        for offset in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            beams = graph.search(
                query_vectors[offset : offset + _QUERY_BATCH_SIZE],
                max(beam_width, k + 1),
            )
            query_idx = offset + np.nonzero(beams != graph.none)[0]
            node_idx = beams[beams != graph.none]
            scores = np.cumsum(query_vectors[query_idx] * vectors[node_idx], axis=1)[
                :, -1
            ]
            results.append(
                _select_top_k(
                    query_ids[query_idx], node_vec_ids.take(node_idx), scores, k
                )
            )
        return pa.concat_tables(results)

    group_keys = "dimensions", "shard", "block"
    blocks = _partition_vectors(queries, _QUERIES_PER_BLOCK, "block")
    replicated_nodes = _replicate_across_partitions(index, blocks, "block")
    replicated_queries = _replicate_across_partitions(blocks, index, "shard")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_nodes.groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _partition_vectors(vectors: DataFrame, size: int, partition_col: str) -> DataFrame:
    """Hash-partition the valid vectors of each dimension into groups of about ``size`` rows."""
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & _is_valid_vector(col("embedding"))
    ).select(
        col("vec_id").cast("long"), "embedding", F.size("embedding").alias("dimensions")
    )
    partition_counts = valid_vectors.groupBy("dimensions").agg(
        ceil(count("*") / size).alias("parts")
    )
    joined = valid_vectors.join(
        broadcast_if_small(partition_counts, "parts"), "dimensions"
    )
    return joined.withColumn(partition_col, pmod(xxhash64("vec_id"), "parts")).drop(
        "parts"
    )


def _replicate_across_partitions(
    rows: DataFrame, other: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of ``other`` with the same vector dimension."""
    return rows.join(
        broadcast_if_small(
            other.select("dimensions", partition_col).distinct(), "parts"
        ),
        "dimensions",
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _load_graph(nodes: pa.Table, vectors: np.ndarray) -> Graph:
    degrees = pc.list_value_length(nodes["edges"]).to_numpy()
    edges = np.full((len(nodes), degrees.max()), len(nodes))
    edges[np.arange(degrees.max()) < degrees[:, None]] = pc.list_flatten(
        nodes["edges"]
    ).to_numpy()
    return Graph(vectors, edges, np.flatnonzero(nodes["is_entry"].to_numpy()))


def _select_top_k(
    query_ids: np.ndarray, node_vec_ids: pa.ListArray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's ``k`` highest-scoring vector ids from its candidate nodes."""
    parent_idx = pc.list_parent_indices(node_vec_ids).to_numpy()
    vec_ids = node_vec_ids.flatten().to_numpy()
    pairs = pa.table(
        {
            "query_id": query_ids[parent_idx],
            "vec_id": vec_ids,
            "score": scores[parent_idx],
        }
    )
    pairs = (
        pairs.filter(query_ids[parent_idx] != vec_ids)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
        .rename_columns({"score_max": "score"})
        .sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
    )
    _, starts, counts = np.unique(
        pairs["query_id"].to_numpy(), return_index=True, return_counts=True
    )
    return pairs.take(concat_ranges(starts, np.minimum(counts, k)))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every twentieth ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0)
    )
