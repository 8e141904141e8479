import numpy as np
import pyarrow.parquet as pq
import pytest

from skysift.llm import nearest_neighbours
from skysift.llm.nearest_neighbours import (
    build_index,
    run_nearest_neighbours,
    search_index,
)
from skysift.llm.pruned_graph import GraphSettings, build_graph
from tests.compare import dataset_path
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def collect_neighbours(results_df):
    """Return the neighbour IDs for each query, ordered by rank."""
    neighbours = {}
    for row in results_df.orderBy("rank").collect():
        neighbours.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(neighbours, vectors, k=20):
    recalls = []
    for query_id, neighbour_ids in neighbours.items():
        exact_ranking = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        recalls.append(
            np.isin(exact_ranking[exact_ranking != query_id][:k], neighbour_ids).mean()
        )
    return np.mean(recalls)


def test_dataset_meets_recall_target_with_exact_scores(spark):
    embeddings = pq.read_table(f"{dataset_path('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    results_df = run_nearest_neighbours(spark, dataset_path("sf0.1"))
    neighbours = collect_neighbours(results_df)
    assert sorted(neighbours) == list(range(0, len(vectors), 20))
    assert {len(ids) for ids in neighbours.values()} == {20} and recall(
        neighbours, vectors
    ) >= 0.95
    for row in results_df.collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], 1e-12
        )


def test_recall_across_shards_and_blocks_with_skewed_norms_and_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_neighbours, "_QUERIES_PER_BLOCK", 64)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 24)) * rng.lognormal(0, 0.6, (4500, 1))
    vectors[::3] = vectors[1] + rng.normal(0, 0.02, (1500, 24))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, GraphSettings(shard_size=1500))
    assert index.count() == 4500 and index.select("shard").distinct().count() == 3
    assert (
        recall(
            collect_neighbours(
                search_index(index, vectors_df.filter("vec_id % 20 = 0"))
            ),
            vectors,
        )
        >= 0.95
    )


def test_pruning_keeps_edges_in_different_directions():
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    graph = build_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]), GraphSettings(degree=8)
    )
    for node, edges in enumerate(graph.edges[:400]):
        offsets = (edges[edges != graph.none] - node + 200) % 400 - 200
        assert len(offsets) <= 12 and offsets.min() < 0 < offsets.max()


def test_handles_ties_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(n, [1.0, 2.0]) for n in range(100)] * 2 + list(
        enumerate(invalid_vectors, 200)
    )
    rows += [
        (None, [9.0, 9.0]),
        (300, [1e150, 0.0, 1.0]),
        (301, [-1e-150, 0.0, 0.0]),
        (400, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows), "shard", "dimensions", "score"
    )
    index = build_index(vectors_df, GraphSettings(shard_size=64))
    neighbours = collect_neighbours(search_index(index, vectors_df, k=3))
    expected_ties = {
        query_id: [n for n in range(4) if n != query_id][:3] for query_id in range(100)
    }
    assert neighbours == expected_ties | {300: [301], 301: [300]}


def test_empty_index_returns_no_rows(spark):
    assert (
        search_index(
            build_index(table(spark, [])), table(spark, [(1, [1.0])])
        ).collect()
        == []
    )
