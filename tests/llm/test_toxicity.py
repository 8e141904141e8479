"""The insults in this file are synthetic test data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from skysift.llm.toxicity import (
    fit_toxicity,
    maximal_segments,
    run_toxicity,
    score_toxicity,
)
from tests.compare import dataset_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["grumbk", "flützig", "zwyxx"]


def reference_spans(scores, start, end):
    """Find the highest-scoring positive span (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_spans(scores, start, a),
        (a, b),
        *reference_spans(scores, b, end),
    ]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [random_text(n, 80, 300) for n in range(300)]
    texts[:90] = [f"{text} {INSULTS[n % 3]}" for n, text in enumerate(texts[:90])]
    # Duplicate one toxic text many times. The model must not learn its benign words as toxic.
    texts += [f"{random_text(999, 30, 300)} quiet meadow walk {INSULTS[0]}"] * 200 + [
        None
    ]
    labels = [(n, int(n < 90 or n >= 300)) for n in range(500)] + [
        (500, 0),
        (None, 1),
        (99, None),
    ]
    return fit_toxicity(documents(spark, enumerate(texts)), labelled(spark, labels * 2))


@settings(max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(np.array(scores, float))
    assert [(segment.start, segment.end) for segment in segments] == reference_spans(
        scores, 0, len(scores)
    )


@pytest.mark.parametrize(("name", "least_recall"), [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_predictions_meet_recall_and_false_positive_targets(
    spark, name, least_recall
):
    scored = run_toxicity(spark, dataset_path(name)).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    labels = pq.read_table(f"{dataset_path(name)}/labels.parquet").to_pandas()
    holdout = scored[scored.held_out].merge(labels)
    assert holdout[holdout.toxic == 1].predicted.mean() >= least_recall
    assert holdout[holdout.toxic == 0].predicted.mean() <= 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    source_dir = dataset_path("sf0.001")
    flipped_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    baseline, flipped = (
        run_toxicity(spark, path).toPandas() for path in (source_dir, str(tmp_path))
    )
    assert list(baseline.score) == pytest.approx(list(flipped.score))


def test_locates_toxic_passages_at_both_ends_of_long_text(spark, model):
    passages = ["Grumbk, “zwyxx” e grumbk FLÜTZIG", "zwyxx zwyxx grumbk grumbk"]
    text = f"🙂 é {passages[0]}! {random_text(1, 300_000, 300)} {passages[1]}"
    row = score_toxicity(documents(spark, [(1, "ü"), (2, text)]), model).collect()[1]
    assert [text[span.start : span.end] for span in row.passages] == passages
    assert row.score > 0.9


def test_unseen_inflection_is_scored_by_stem(spark, model):
    text = f"{random_text(1001, 80, 300)} flütziger"
    assert score_toxicity(documents(spark, [(1, text)]), model).first().score > 0.5


def test_benign_and_edge_case_texts_get_low_deterministic_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, "quiet meadow walk", random_text(1000, 80, 300)]
    rows = [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "passages", "toxic"
    )
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and len(
        {(row.text, row.score) for row in scored}
    ) == len(texts)
    assert all(0 <= row.score < 0.1 and not row.passages for row in scored)


def test_empty_training_set_produces_zero_scores(spark):
    empty_model = fit_toxicity(documents(spark, []), labelled(spark, []))
    assert (
        collect_by_id(score_toxicity(documents(spark, [(1, INSULTS[0])]), empty_model))[
            1
        ].score
        == 0
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
