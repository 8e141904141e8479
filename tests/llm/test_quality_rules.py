from collections import Counter

import pyarrow.parquet as pq

from skysift.llm.quality_rules import evaluate_quality, run_quality_rules
from tests.compare import dataset_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    get_executed_plan,
    random_text,
    load_shared_texts,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def repeated_windows(words, width):
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return [range(i, i + width) for i, ngram in enumerate(ngrams) if counts[ngram] > 1]


def base_measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    n_repeat_words = len(set().union(*repeated_windows(words, 3)))
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_dataset_matches_reference_metrics_and_keeps_high_quality_documents(spark):
    results = collect_by_id(run_quality_rules(spark, dataset_path("sf0.01")))
    expected = {
        doc_id: base_measures(text) for doc_id, text in load_shared_texts().items()
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in results.items()
    } == expected
    labels = pq.read_table(f"{dataset_path('sf0.01')}/labels.parquet").to_pylist()
    high_quality_rows = [
        results[label["doc_id"]] for label in labels if label["quality"]
    ]
    assert all(row.kept or row.base_failed for row in high_quality_rows)


def test_edge_case_and_long_texts_match_reference_metrics(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <b>\n \n \na <b>\r\na <b>\n#",
        random_text(1, 400_000, vocabulary=50),
    ]
    results = collect_by_id(evaluate_quality(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert tuple(results[doc_id][name] for name in BASE_COLUMNS) == base_measures(
            text or ""
        )
    assert not results[0].kept and results[0].covered_fraction == 0


def test_repetition_metrics_match_brute_force(spark):
    passage = random_text(0, 30)
    texts = [
        f"{random_text(seed, seed, 4)} {passage} {random_text(seed + 50, 9, 3)} {passage[: 8 * seed]}"
        for seed in range(1, 25)
    ]
    results = collect_by_id(evaluate_quality(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        words, row = text.split(), results[doc_id]
        spans = [
            span
            for width in range(1, len(words))
            for span in repeated_windows(words, width)
        ]
        char_counts = {span: sum(len(words[i]) for i in span) for span in spans}
        qualifying_spans = [
            span for span in spans if len(span) >= 3 or char_counts[span] >= 100
        ]
        covered = sorted(set().union(*qualifying_spans))
        assert row.longest_repeat == max(char_counts.values())
        assert [i for span in row.repeats for i in range(*span)] == covered
        assert row.covered_chars == sum(len(words[i]) for i in covered)
    assert any(row.repeats for row in results.values())


def test_each_repetition_threshold_rejects_text_that_passes_base_rules(spark):
    texts = [
        random_text(1, 300),
        f"{random_text(2, 60)} {random_text(3, 180)} {random_text(2, 60)}",
        f"{random_text(4, 500)} {random_text(5, 5000)} {random_text(4, 500)}",
    ]
    clean, high_coverage, long_repeat = evaluate_quality(
        documents(spark, enumerate(texts))
    ).collect()
    assert clean.kept
    assert (
        not (high_coverage.base_failed or high_coverage.kept)
        and high_coverage.longest_repeat < 2000
    )
    assert (
        not (long_repeat.base_failed or long_repeat.kept)
        and long_repeat.covered_fraction < 0.3
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (None, random_text(1, 60)),
    ]
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    ).collect()
    actual = [(row.kept, row.n_words, row["ODD NAME.X"]) for row in results]
    assert actual == [(True, 60, "extra")] * 3


def test_short_repeated_lines_count_towards_covered_fraction(spark):
    # These advertising lines are synthetic test data.
    ad_lines = {"subscribe right today": 4, "click here for more offers": 7}
    texts = [
        "\n".join(f"{random_text(n, ad_lines[line])}\n{line}" for n in range(20))
        for line in ad_lines
    ]
    results = collect_by_id(evaluate_quality(documents(spark, enumerate(texts))))
    for doc_id, line in enumerate(ad_lines):
        row = results[doc_id]
        assert row.covered_chars == 20 * len(line.replace(" ", ""))
        assert row.longest_repeat < 100 and not (row.base_failed or row.kept)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        run_quality_rules(spark, dataset_path("sf0.001")).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
