"""The email address in this file is synthetic test data."""

import pytest
import sentencepiece

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from skysift.llm.piece_encoding import PIECE_MODEL
from skysift.llm.vocabularies import vocabulary_path
from tests.compare import dataset_path
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    load_shared_texts,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = random_text(1, 200)
LETTER = random_text(2, 80)
LONG = random_text(3, 100_000)
ROWS = [
    (1, STORY, "en", "web", len(STORY)),
    (1, STORY, "en", "web", len(STORY)),
    (2, replace_random_words(STORY, 1, 2), "en", "books", None),
    (3, f"{LETTER} someone@example.org", None, None, None),
    (4, "spam " * 100, "en", "web", 500),
    (5, None, "en", "web", None),
    (6, "", "de", "web", 0),
    (7, LONG, "de", "books", len(LONG)),
    (None, random_text(4, 60), "en", "web", None),
]
CONFLICTING_COLUMNS = (
    "kept",
    "component_id",
    "spans",
    "topic",
    "sampled",
    "n_tokens",
    "ids",
)


def through(spark, stage_name):
    docs = with_conflicting_columns(
        spark.createDataFrame(ROWS, SCHEMA), *CONFLICTING_COLUMNS
    )
    result = dict(STAGES)[stage_name](spark, docs, "")
    assert (
        stage_name == STAGES[-1][0]
        or result.dtypes == docs.select(DOCUMENT_COLUMNS).dtypes
    )
    return sorted(result.collect(), key=lambda row: row.doc_id or 99)


def test_quality_stage_drops_short_and_repetitive_texts(spark):
    assert [row.doc_id for row in through(spark, "quality_rules")] == [
        1,
        1,
        2,
        3,
        7,
        None,
    ]


def test_jaccard_stage_keeps_one_row_per_component(spark):
    assert [row.doc_id for row in through(spark, "jaccard_join")] == [
        1,
        3,
        4,
        5,
        6,
        7,
        None,
    ]


def test_redaction_stage_only_modifies_rows_with_pii(spark):
    redacted = (3, f"{LETTER} [EMAIL]", None, None, len(LETTER) + 8)
    assert through(spark, "personal_data") == [*ROWS[:3], redacted, *ROWS[4:]]


def test_mixing_stage_returns_subset_of_input_rows(spark):
    sampled_rows = through(spark, "mixing")
    assert sampled_rows and set(sampled_rows) <= set(ROWS)


def test_encoding_stage_encodes_every_row(spark):
    encoded = through(spark, "piece_encoding")
    assert [row.n_tokens > 2 for row in encoded] == [bool(row[1]) for row in ROWS]


def test_pipeline_outputs_token_ids_for_clean_deduplicated_texts(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_MODEL))
    )
    texts = [
        tokenizer.decode(row.ids)
        for row in run(spark, dataset_path("sf0.01")).collect()
    ]
    assert len(texts) / len(load_shared_texts()) == pytest.approx(0.4, abs=0.08)
    assert len(set(texts)) == len(texts)
    assert all(len(text.split()) >= 45 and "@" not in text for text in texts)
    assert any("[EMAIL]" in text for text in texts)


def test_encoding_stage_returns_decoded_text_and_source_spans(spark):
    for row, (_, text, *_) in zip(through(spark, "piece_encoding"), ROWS, strict=True):
        source = (text or "").encode()
        assert row.decoded == (text or "")
        assert len(row.starts) == len(row.ends) == len(row.ids)
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
