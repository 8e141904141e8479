import random
from itertools import combinations

import numpy as np
import pytest

from skysift.llm import jaccard_join
from skysift.llm.combination_prefixes import JaccardThreshold, compute_signatures
from skysift.llm.components import connected_components
from skysift.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
    run_jaccard_join,
)
from skysift.llm.shingles import HASH_BITS
from skysift.storage.workspace import workspace
from tests.compare import dataset_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    load_shared_texts,
    with_conflicting_columns,
)


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {" ".join(words[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, percent):
    for left_id, right_id in combinations(shingle_sets, 2):
        min_size, max_size = sorted(
            (len(shingle_sets[left_id]), len(shingle_sets[right_id]))
        )
        if min_size and 100 * min_size >= percent * max_size:
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                yield left_id, right_id


def brute_force(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in find_similar_pairs(shingle_sets, percent):
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def make_near_duplicate_texts():
    """Generate two clusters of edited copies of one template, overlapping excerpts and edge cases."""
    template = random_text(1, 200)
    source_words = random_text(2, 400).split()
    texts = [replace_random_words(template, seed, seed % 7) for seed in range(120)]
    texts += [
        replace_random_words(f"{template} {random_text(3, 45)}", seed, seed % 3)
        for seed in range(40)
    ]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 120, 6)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two  WORDS",
        "two words more",
        "ä",
        "Ä",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


def test_dataset_matches_brute_force(spark):
    actual = collect_by_id(run_jaccard_join(spark, dataset_path("sf0.01")))
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == brute_force(
        load_shared_texts(), 4, 85
    )


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_clusters_spanning_multiple_tiles_match_brute_force(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 8)
    texts = make_near_duplicate_texts()
    components_df = jaccard_components(documents(spark, texts.items()), width, percent)
    assert collect_by_id(components_df) == brute_force(texts, width, percent)


def test_pairs_and_exact_duplicates_cover_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 8)
    sets = {
        doc_id: shingles(text, 5)
        for doc_id, text in make_near_duplicate_texts().items()
    }
    pairs, duplicates = (
        df.collect()
        for df in jaccard_pairs(documents(spark, make_near_duplicate_texts().items()))
    )
    assert duplicates and all(
        sets.pop(doc_id) == sets[root] for doc_id, root in duplicates
    )
    assert sorted(pairs) == [
        (
            left_id,
            right_id,
            len(sets[left_id] & sets[right_id]) / len(sets[left_id] | sets[right_id]),
        )
        for left_id, right_id in find_similar_pairs(sets, 80)
    ]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = random_text(1, 103).split()
    long_text = random_text(2, 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:88]),
        " ".join(words[16:]),
        long_text,
        replace_random_words(long_text, 3, 500),
        f"{long_text[:600_000]} {random_text(4, 50_000)}",
    ]
    actual = collect_by_id(
        jaccard_components(documents(spark, enumerate(texts)), 4, 85)
    )
    assert [actual[doc_id].component_id for doc_id in range(6)] == [0, 0, 2, 3, 3, 5]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_signature_indexed_by_smaller_set(percent):
    rng = np.random.default_rng(percent)
    threshold = JaccardThreshold(percent)
    for _ in range(400):
        union_size = int(rng.integers(1, 400))
        levels = rng.choice(rng.choice([2, 9, 20], 2), union_size).astype(np.uint64)
        tokens = np.sort(
            levels << HASH_BITS | rng.integers(0, 2**HASH_BITS, union_size, np.uint64)
        )
        # The sets differ in their rarest tokens, which is the worst case for prefix filtering.
        diff_size = union_size - threshold.min_overlap(union_size)
        membership = np.append(
            rng.random(diff_size) < rng.random(), np.full(union_size - diff_size, 2)
        )
        small, large = sorted(
            (tokens[membership != 0], tokens[membership != 1]), key=len
        )
        small_sigs, large_sigs = (
            compute_signatures(subset, len(subset), threshold)
            for subset in (small, large)
        )
        indexed = small_sigs["signature"][
            small_sigs["indexed"] & (small_sigs["max_partner"] >= len(large))
        ]
        assert np.isin(
            indexed, large_sigs["signature"][large_sigs["max_partner"] >= len(small)]
        ).any()


@pytest.mark.parametrize("size", [100, 1100, 100_000])
def test_signature_count_scales_linearly_when_all_tokens_are_frequent(size):
    hashes = np.random.default_rng(size).integers(0, 2**HASH_BITS, size, np.uint64)
    signatures = compute_signatures(
        np.sort(hashes | 30 << HASH_BITS), size, JaccardThreshold(85)
    )
    assert 0.15 * size < len(signatures["signature"]) < 3 * size


def test_connected_components_maps_chains_and_stars_to_min_id(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(200, 260)), (7, 7)]
    with workspace(spark, "test") as ws:
        components_df = connected_components(
            spark.createDataFrame(edges, "doc_id long, root long"), ws
        )
        roots = dict(components_df.collect())
    star_roots = dict.fromkeys([*range(201, 260), 999], 200)
    assert roots == dict.fromkeys(range(101, 160), 100) | star_roots


def test_drop_near_duplicates_handles_null_ids_duplicate_ids_and_conflicting_columns(
    spark,
):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (8, replace_random_words(text, 1, 1)),
        (None, text),
        (5, other_text),
        (6, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "block", "tokens", "root"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 3, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
