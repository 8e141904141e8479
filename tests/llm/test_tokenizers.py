"""Test encoding and token counting against the reference tokenizers run on unsplit texts."""

import hashlib
import struct

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm.piece_codec import PieceCodec
from skysift.llm.piece_encoding import (
    PIECE_MODEL,
    decode_pieces,
    encode_pieces,
    run_piece_encoding,
)
from skysift.llm.token_counts import BYTE_PAIR_MODEL, count_tokens, run_token_counts
from skysift.llm.vocabularies import vocabulary_path
from tests.compare import dataset_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    binary,
    collect_by_id,
    documents,
    get_executed_plan,
    random_text,
    load_shared_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u3000",
        "\u200b",
        "\x1c",
        "\x00",
        "\x01",
    ],
    *[
        "the",
        "a",
        "'s",
        "12",
        "!",
        "e",
        "\u0301",
        "é",
        "ﬁ",
        "½",
        "¨",
        "ｶ",
        "ﾞ",
        "㍿",
        "日本",
        "🧿",
    ],
    *["<s>", "<unk>", "<|endoftext|>", "\ufffd", "▁"],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=6
)


def model_with_normaliser(rules):
    """Return the model bytes with an optional normaliser override (the default character map is empty)."""
    model_proto = vocabulary_path(PIECE_MODEL).read_bytes()
    if rules is None:
        return model_proto
    rule_name, trim_whitespace = rules
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=trim_whitespace,
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return model_proto + b"\x1a" + length_varint + spec


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=model_with_normaliser(None))


@pytest.mark.parametrize("rules", [None, ("nmt_nfkc", True), ("nmt_nfkc_cf", False)])
def test_token_ids_and_spans_match_sentencepiece(rules):
    codec = PieceCodec(model_with_normaliser(rules))
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model_with_normaliser(rules)
    )

    @settings(max_examples=300)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        pieces = codec.encode(binary(texts))
        for text, rows in zip(
            texts, np.split(np.column_stack(pieces[:3]), pieces.bounds[1:-1])
        ):
            expected = tokenizer.encode_as_offset_mapping(text.encode())
            assert rows[:, 0].tolist() == tokenizer.encode(text)
            assert list(map(tuple, rows[:, 1:].tolist())) == expected["offsets"]

    assert_matches_reference()


def test_dataset_encoding_and_decoding_match_sentencepiece(spark, library):
    actual = collect_by_id(run_piece_encoding(spark, dataset_path("sf0.01")))
    for doc_id, text in load_shared_texts().items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert actual[doc_id] == (doc_id, len(ids), *digests)


def test_edge_case_rows_round_trip_with_contiguous_spans(spark, library):
    path = vocabulary_path(PIECE_MODEL)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "starts", "decoded")
    actual = decode_pieces(encode_pieces(docs, path), path).toArrow().to_pylist()
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["ids"] == library.encode(text, add_bos=True, add_eos=True)
        assert row["decoded"] == text.replace("▁", " ")
        assert [0, *row["ends"]] == [*row["starts"], len(text.encode())]


def test_decoding_ignores_null_token_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([],), ([None, 272],)], "ids array<long>")
    decoded = decode_pieces(ids_df, vocabulary_path(PIECE_MODEL)).collect()
    assert [row.decoded for row in decoded] == ["", "", "the"]


def test_dataset_token_counts_match_reference_without_shuffle(spark):
    tokenizer = tokenizers.Tokenizer.from_file(str(vocabulary_path(BYTE_PAIR_MODEL)))
    counts_df = run_token_counts(spark, dataset_path("sf0.01"))
    actual = collect_by_id(counts_df)
    for doc_id, text in load_shared_texts().items():
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        assert actual[doc_id] == (doc_id, len(text.encode()), n_tokens, n_tokens > 512)
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("name", [BYTE_PAIR_MODEL, "word_bpe_49k.json", PIECE_MODEL])
def test_splitting_texts_preserves_token_counts(spark, library, name):
    rng = np.random.default_rng(0)
    path = vocabulary_path(name)
    fragment_indices = rng.integers(len(FRAGMENTS), size=(5000, 9))
    texts = ["".join(FRAGMENTS[i] for i in indices) for indices in fragment_indices]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, random_text(1, 100_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), path
    ).collect()
    full_texts = [row.text or "" for row in actual]
    if name == PIECE_MODEL:
        expected = library.encode(full_texts)
    else:
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        expected = tokenizer.encode_batch(full_texts, add_special_tokens=False)
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == list(map(len, expected))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(documents(spark, []), vocabulary_path(PIECE_MODEL)).collect()
        == []
    )
    assert (
        count_tokens(documents(spark, []), vocabulary_path(BYTE_PAIR_MODEL)).collect()
        == []
    )
