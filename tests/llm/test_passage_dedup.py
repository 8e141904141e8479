import hashlib

import numpy as np
import pytest

from skysift.llm import passage_dedup
from skysift.llm.passage_dedup import remove_repeated_passages, run_passage_dedup
from tests.compare import dataset_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    load_shared_texts,
    with_conflicting_columns,
)


def brute_force(texts, width=100):
    """Return each document's removed spans and retained bytes by tracking every window seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = True
            seen.add(data[start : start + width])
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id] = (
            spans.tolist(),
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def deduplicated(spark, texts, width=100):
    rows = collect_by_id(
        remove_repeated_passages(documents(spark, texts.items()), width)
    )
    return {
        doc_id: (list(map(list, row.removed)), bytes(row.kept))
        for doc_id, row in rows.items()
    }


def test_dataset_matches_brute_force(spark):
    texts = load_shared_texts()
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (spans, retained) in brute_force(texts).items()
        for size in [len(texts[doc_id].encode())]
    }
    assert collect_by_id(run_passage_dedup(spark, dataset_path("sf0.01"))) == expected


@pytest.mark.parametrize("width", [8, 100])
def test_edge_case_periodic_and_long_texts_match_brute_force(spark, width):
    long_text = random_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "b" * 100,
        "c" * 101,
        "é" * 49 + "!",
        "?" + "é" * 80,
        replace_random_words(long_text, 2, 300),
        long_text[1000:1099],
        long_text[2000:2100],
        long_text,
    ]
    # Use descending IDs, some negative, to catch code that relies on row order instead of doc_id.
    texts = {5 - i: text for i, text in enumerate(texts)}
    assert deduplicated(spark, texts, width) == brute_force(texts, width)


def test_skewed_bucket_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_BUCKET_BYTES", 8192)
    monkeypatch.setattr(passage_dedup, "_WINDOWS_AT_ONCE", 512)
    line = random_text(1, 14)
    passage = random_text(2, 60)
    texts = {
        n: f"{random_text(n, n % 9, 3)} {line if n % 3 else passage} {random_text(-n - 1, 12, 3)}"
        for n in range(400)
    }
    assert deduplicated(spark, texts) == brute_force(texts)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    rows = [
        (None, first),
        (1, first),
        (1, first),
        (2, first),
        (3, second),
        (3, second + " end"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "variant", "removed", "kept", "bucket"
    )
    retained_sizes = [
        (row.doc_id, len(row.kept)) for row in remove_repeated_passages(docs).collect()
    ]
    assert (
        retained_sizes.count((None, len(first))) == 1
        and retained_sizes.count((1, len(first))) == 2
    )
    assert (2, 0) in retained_sizes
    assert sum(size for doc_id, size in retained_sizes if doc_id == 3) == len(
        second + " end"
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicated(spark, {}) == {}
