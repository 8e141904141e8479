"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

1. Count shingle frequencies across the corpus and sort each set by ascending frequency.
2. Deduplicate identical sets, linking each to the smallest ``doc_id`` as its representative.
3. Emit signatures from the token combinations of each set's extended prefix. Each signature is
   assigned a leader, and the sets that emit any of a leader's signatures form its candidate group.
   Similar sets share a signature and therefore a group, and a set is shuffled once per group
   instead of once per candidate pair.
4. Verify each group in tiles of bounded size, each returning a spanning forest of its matches.
5. If a multi-tile group still has several components, verify the members outside the largest one
   against the whole group. Only pairs that are already connected are ever skipped.

Shingles are compared by 58-bit hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from skysift.llm.arrays import group_ids_from_bounds
from skysift.llm.columns import temp_column_name
from skysift.llm.combination_prefixes import JaccardThreshold, compute_signatures
from skysift.llm.components import connected_components, local_roots
from skysift.llm.shingles import HASH_BITS, ranked_sets
from skysift.llm.texts import Texts, balanced_slices
from skysift.sources.dataset import read_table
from skysift.storage.scratch import materialize
from skysift.storage.workspace import Workspace, workspace

# Target number of tokens per tile, and approximate maximum number of sets per tile.
_TILE_TOKENS = 2**19
_TILE_SETS = 256
# Number of shingle columns in each block of a tile's incidence matrix.
_MATRIX_COLUMNS = 2**13

_POSTINGS_SCHEMA = """
    signature long, max_partner long, indexed boolean, doc_id long, size long, level double
"""
_FOREST_SCHEMA = "doc_id long, root long"
_PAIRS_SCHEMA = "doc_id long, other_id long, similarity double"


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Each document is a set of ``shingle_words``-word shingles, split on ASCII whitespace with A-Z
    lowercased. Two documents match when their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the document's connected component.

    A text with fewer words is a single shingle. A null text or one without words has no shingles
    and matches nothing. A row with a null ``doc_id`` matches nothing and has a null component.
    Rows that share a ``doc_id`` are treated as one node with the union of their edges.
    """
    threshold = JaccardThreshold(percent)
    with workspace(docs.sparkSession, "jaccard") as work:
        sets, duplicates, distinct_sets = _deduplicate_sets(
            docs, shingle_words, threshold, work
        )
        members = _build_candidate_groups(distinct_sets, threshold, work)
        forest_fn = _make_spanning_forest_fn(threshold)
        edges = _group_by_tile(
            _assign_leader_tiles(members), distinct_sets, work
        ).applyInArrow(forest_fn, _FOREST_SCHEMA)
        roots = connected_components(edges.unionByName(duplicates), work)
        unmerged = _find_unmerged_members(members, roots, work)
        if not unmerged.isEmpty():
            grid = _group_by_tile(
                _assign_grid_tiles(unmerged, members, work), distinct_sets, work
            )
            roots = connected_components(
                grid.applyInArrow(forest_fn, _FOREST_SCHEMA).union(roots), work
            )

        component = coalesce("root", "doc_id").alias("component_id")
        labelled = sets.join(roots, "doc_id", "left").select(
            "doc_id", "n_shingles", component
        )
        return materialize(labelled, "components")


def jaccard_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs behind ``jaccard_components``, with identical sets deduplicated.

    The first DataFrame holds pairs of distinct sets: ``doc_id``, the larger ``other_id`` and
    ``similarity``. The second maps each duplicate ``doc_id`` to its representative ``root``.
    The number of pairs is quadratic in cluster size, so prefer the components where possible.
    """
    threshold = JaccardThreshold(percent)

    def find_pairs(tile: pa.Table) -> pa.Table:
        ids, sizes, overlaps, is_match = _compare_tile_pairs(tile, threshold)
        left, right = np.nonzero(is_match & (ids[:, None] < ids))
        similarity = overlaps[left, right] / (
            sizes[left] + sizes[right] - overlaps[left, right]
        )
        return pa.table(
            {"doc_id": ids[left], "other_id": ids[right], "similarity": similarity}
        )

    with workspace(docs.sparkSession, "jaccard") as work:
        _, duplicates, distinct_sets = _deduplicate_sets(
            docs, shingle_words, threshold, work
        )
        members = _build_candidate_groups(distinct_sets, threshold, work)
        assignments = _assign_leader_tiles(members), _assign_grid_tiles(
            members.filter("tiles > 1"), members, work
        )
        leader_pairs, grid_pairs = (
            _group_by_tile(df, distinct_sets, work).applyInArrow(
                find_pairs, _PAIRS_SCHEMA
            )
            for df in assignments
        )
        return (
            materialize(leader_pairs.union(grid_pairs).distinct(), "pairs"),
            materialize(duplicates.filter("doc_id != root").distinct(), "copies"),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row of each component of ``jaccard_components``, with all its columns.

    The smallest ``doc_id`` is kept, with ties broken by text. All rows with a null id are kept.
    """
    representative_col = temp_column_name()
    row_number_col = temp_column_name()
    representatives = (
        jaccard_components(docs, shingle_words, percent)
        .filter(col("doc_id") == col("component_id"))
        .select(col("doc_id").alias(representative_col))
    )
    return (
        docs.join(
            representatives, col("doc_id") == col(representative_col), "left_semi"
        )
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
        .union(docs.filter(col("doc_id").isNull()))
    )


def _deduplicate_sets(
    docs: DataFrame, shingle_words: int, threshold: JaccardThreshold, work: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sets, each matchable set's representative id, and the representative sets."""
    sets = work.store(ranked_sets(docs, shingle_words, threshold.min_overlap), "sets")
    matchable = sets.dropna(subset=["doc_id", "digest"])
    min_exprs = [F.min(name).alias(name) for name in ("doc_id", "n_shingles", "tokens")]
    representatives = work.store(matchable.groupBy("digest").agg(*min_exprs), "firsts")
    duplicates = matchable.join(
        representatives.selectExpr("digest", "doc_id AS root"), "digest"
    )
    return (
        sets,
        work.store(duplicates.select("doc_id", "root"), "copies"),
        representatives.drop("digest"),
    )


def _build_candidate_groups(
    sets: DataFrame, threshold: JaccardThreshold, work: Workspace
) -> DataFrame:
    """Return each candidate group's members, excluding the leader, with the group's tile count."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(
                batch["n_shingles"].to_numpy(), _TILE_TOKENS
            ):
                row_postings = [
                    _build_postings(row, threshold)
                    for row in batch[row_slice].to_pylist()
                ]
                columns = {
                    name: np.concatenate([p[name] for p in row_postings])
                    for name in row_postings[0]
                }
                yield pa.record_batch(columns)

    postings = work.store(sets.mapInArrow(emit_postings, _POSTINGS_SCHEMA), "postings")
    # Pick the set with the most frequent shingles as leader, as it is likeliest to match the rest.
    leaders = (
        postings.filter("indexed")
        .groupBy("signature")
        .agg(
            F.max(struct("level", "doc_id"))["doc_id"].alias("leader"),
            F.min("size").alias("smallest"),
        )
    )
    members = (
        postings.join(work.store(leaders, "leaders"), "signature")
        .filter(
            (col("doc_id") != col("leader")) & (col("max_partner") >= col("smallest"))
        )
        .select("leader", "doc_id", "size")
        .distinct()
    )
    members = work.store(members, "members")
    return members.join(_count_tiles_per_group(members, "tiles", work), "leader")


def _build_postings(row: dict, threshold: JaccardThreshold) -> dict[str, np.ndarray]:
    tokens = np.frombuffer(row["tokens"], np.uint64)
    size = row["n_shingles"]
    signatures = compute_signatures(tokens, size, threshold)
    metadata = {
        "doc_id": row["doc_id"],
        "size": size,
        "level": (tokens >> HASH_BITS).sum() / size,
    }
    count = len(signatures["signature"])
    return signatures | {
        name: np.full(count, value) for name, value in metadata.items()
    }


def _count_tiles_per_group(
    members: DataFrame, output_col: str, work: Workspace
) -> DataFrame:
    weight = greatest("size", lit(_TILE_TOKENS // _TILE_SETS))
    num_tiles = least(ceil(F.sum(weight) / _TILE_TOKENS), F.count("*"))
    return work.store(
        members.groupBy("leader").agg(num_tiles.alias(output_col)), output_col
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(num_buckets_col) - 1))


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile and replicate the leader to every tile of its group."""
    tile = struct("leader", _hash_bucket("tiles").alias("column")).alias("tile")
    return members.select(
        tile, explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()


def _find_unmerged_members(
    members: DataFrame, roots: DataFrame, work: Workspace
) -> DataFrame:
    """Return the members of multi-tile groups that are outside their group's largest component."""
    labelled = (
        members.filter(col("tiles") > 1)
        .join(roots, "doc_id", "left")
        .withColumn("root", coalesce("root", "doc_id"))
    )
    sizes = labelled.groupBy("leader", "root").count()
    largest = sizes.groupBy("leader").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    unmerged = labelled.join(work.store(largest, "largest"), "leader").filter(
        "root != largest"
    )
    return work.store(unmerged.select(members.columns), "outsiders")


def _assign_grid_tiles(
    probes: DataFrame, members: DataFrame, work: Workspace
) -> DataFrame:
    """Assign grid tiles so that each probe set shares a tile with every member of its group."""
    row_counts = _count_tiles_per_group(probes, "rows", work)

    def assign_tiles(sets: DataFrame, row: Column, column: Column) -> DataFrame:
        assigned = (
            sets.join(row_counts, "leader")
            .withColumn("row", row)
            .withColumn("column", column)
        )
        return assigned.select(
            struct("leader", "row", "column").alias("tile"), "doc_id"
        )

    probe_tiles = assign_tiles(probes, _hash_bucket("rows"), _explode_buckets("tiles"))
    return probe_tiles.union(
        assign_tiles(members, _explode_buckets("rows"), _hash_bucket("tiles"))
    ).distinct()


def _group_by_tile(
    assignments: DataFrame, sets: DataFrame, work: Workspace
) -> GroupedData:
    return work.store(assignments, "seats").join(sets, "doc_id").groupBy("tile")


def _make_spanning_forest_fn(
    threshold: JaccardThreshold,
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that builds a spanning forest of the matches within a tile."""

    def build_forest(tile: pa.Table) -> pa.Table:
        ids, _, _, is_match = _compare_tile_pairs(tile, threshold)
        roots = ids[local_roots(is_match | (ids[:, None] == ids))]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    return build_forest


def _compare_tile_pairs(
    tile: pa.Table, threshold: JaccardThreshold
) -> tuple[np.ndarray, ...]:
    """Return a tile's sorted ids, set sizes, pairwise overlaps and pairwise match mask."""
    tile = tile.sort_by("doc_id")
    sizes = tile["n_shingles"].to_numpy()
    overlaps = _intersection_sizes(tile["tokens"])
    is_match = threshold.max_partner(sizes[:, None], overlaps) >= sizes
    return tile["doc_id"].to_numpy(), sizes, overlaps, is_match


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets by matrix multiplication."""
    tokens = Texts.of(sets)
    values = tokens.data.view(np.uint64)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    rows = group_ids_from_bounds(tokens.bounds // 8)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    num_shared = np.count_nonzero(counts > 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, num_shared, _MATRIX_COLUMNS):
        in_block = (columns >= offset) & (columns < offset + _MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, num_shared - offset)), np.float32
        )
        matrix[rows[in_block], columns[in_block] - offset] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents using 4-word shingles and an 85% similarity threshold."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )
