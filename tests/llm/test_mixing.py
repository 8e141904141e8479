import re

import pytest
from pyspark.sql.functions import lit

from skysift.llm.mixing import (
    TEMPERED_MARGINS,
    Margin,
    sample_mixture,
    run_mixture,
    with_tokens_and_topic,
)
from tests.compare import dataset_path
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)


def make_skewed_corpus(spark, n_rows=30_000):
    """Build a corpus skewed towards one source, with language correlated with source."""
    return spark.range(n_rows).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 7 < IF(id % 10 < 6, 6, 3), 'en', 'de') AS lang",
        "IF(id % 11 < 8, 'general', 'science') AS topic",
        "50 + id % 101 AS n_tokens",
    )


def token_shares(pdf, group_col, weight_col):
    weighted_tokens = pdf.groupby(pdf[group_col].fillna("none")).apply(
        lambda group: (group.n_tokens * group[weight_col]).sum()
    )
    return (weighted_tokens / pdf.n_tokens.sum()).to_dict()


def test_probabilities_and_sample_match_all_target_margins(spark):
    margins = [
        Margin("source", {"web": 5, "books": 4, None: 1}),
        Margin("lang", {"en": 0.6, "de": 0.4}),
        Margin("topic", exponent=0),
    ]
    mixture_pdf = sample_mixture(
        make_skewed_corpus(spark), margins, budget_share=0.2
    ).toPandas()
    for weight_col, tolerance in (("probability", 0.002), ("sampled", 0.1)):
        by_source = {"web": 0.1, "books": 0.08, "none": 0.02}
        assert token_shares(mixture_pdf, "source", weight_col) == pytest.approx(
            by_source, tolerance
        )
        assert token_shares(mixture_pdf, "lang", weight_col) == pytest.approx(
            {"en": 0.12, "de": 0.08}, tolerance
        )
        by_topic = {"general": 0.1, "science": 0.1}
        assert token_shares(mixture_pdf, "topic", weight_col) == pytest.approx(
            by_topic, tolerance
        )


def test_rare_category_is_fully_sampled_and_unlisted_category_is_excluded(spark):
    mixture_pdf = sample_mixture(
        make_skewed_corpus(spark, 2000), [Margin("source", {"web": 1, None: 1})]
    ).toPandas()
    assert mixture_pdf[mixture_pdf.source.isna()].sampled.all()
    assert not mixture_pdf[mixture_pdf.source == "books"].sampled.any()
    assert token_shares(mixture_pdf, "source", "probability")["web"] == pytest.approx(
        0.25
    )


def test_dataset_matches_temperature_scaled_margins_without_python_udfs(spark):
    mixture_df = run_mixture(spark, dataset_path("sf0.01"))
    mixture_pdf = mixture_df.toPandas()
    for margin in TEMPERED_MARGINS:
        target_weights = (
            mixture_pdf.groupby(margin.column).n_tokens.sum() ** margin.exponent
        )
        expected = pytest.approx(
            (0.5 * target_weights / target_weights.sum()).to_dict(), 0.01
        )
        assert token_shares(mixture_pdf, margin.column, "probability") == expected
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixture_df))


def test_sampling_depends_only_on_row_and_seed(spark):
    docs = make_skewed_corpus(spark, 300)
    margins = [Margin("lang")]

    def get_sampled_ids(df, seed):
        sample_df = sample_mixture(df, margins, seed=seed).where("sampled")
        return sorted(row.doc_id for row in sample_df.collect())

    baseline_ids = get_sampled_ids(docs, 1)
    assert get_sampled_ids(docs.union(docs).repartition(5), 1) == sorted(
        baseline_ids * 2
    )
    assert get_sampled_ids(docs, 2) != baseline_ids


def test_token_counts_and_topics_use_full_text(spark):
    long_text = f"{random_text(1, 10**5)} THEOREM"
    texts = [None, "", "...", "Copyright, rights; price.", "price server", long_text]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "topic", "n_tokens"
    )
    actual = collect_by_id(with_tokens_and_topic(docs))
    assert [(row.n_tokens, row.topic) for _, row in sorted(actual.items())] == [
        *[(0, "general")] * 3,
        (3, "legal"),
        (2, "computing"),
        (10**5 + 1, "science"),
    ]


def test_handles_all_null_rows_and_conflicting_columns(spark):
    null_columns = {
        name: lit(None).cast("string") for name in ("text", "source", "lang", "topic")
    }
    docs = make_skewed_corpus(spark, 10).withColumns(
        {
            **null_columns,
            "doc_id": lit(None).cast("long"),
            "n_tokens": lit(None).cast("long"),
        }
    )
    actual = sample_mixture(
        with_conflicting_columns(docs, "probability", "sampled", "value_0", "tokens")
    ).collect()
    assert [(row.probability, row.sampled) for row in actual] == [(0.0, False)] * 10


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(make_skewed_corpus(spark, 0)).collect() == []
