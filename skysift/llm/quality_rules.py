"""Quality rules that reject texts that are too short or too repetitive.

A word-level suffix array puts identical passages next to each other. Each interval of its
longest-common-prefix (LCP) array is a repeated substring, and the deepest interval containing a
suffix is the longest repeat starting there. A repeat is maximal if no earlier repeat contains it,
and the union of the maximal repeats is the repeated part of the text. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_divide

from skysift.llm.arrays import (
    merge_spans,
    group_ids_from_bounds,
    prefix_sums,
    sorted_distinct,
)
from skysift.llm.columns import with_text_columns
from skysift.llm.suffix_arrays import lcp_array, suffix_array
from skysift.llm.texts import Texts, Words, lists
from skysift.sources.dataset import read_table

# The characters that are counted as symbols.
SYMBOLS = b"#*$%&|<>"
# A word counts as repeated if it is part of a repeated n-gram of this size.
WINDOW_WORDS = 3

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text. Character counts exclude whitespace."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    # Unigrams and bigrams recur in any prose, so they must reach this length to count as repeats.
    min_repeat_chars: int = 100
    max_covered_fraction: float = 0.3
    max_repeat_chars: int = 2000


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and symbols.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
      counts the words in trigrams that occur at least twice.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``repeats`` is the union of the maximal repeats of at least three words or
      ``min_repeat_chars`` characters, as half-open spans of word indices. ``covered_chars`` and
      ``covered_fraction`` give its size.
    - ``longest_repeat`` is the length of the longest repeated word sequence, in characters.
    - ``kept``: the text passes the base rules, and ``covered_fraction`` and ``longest_repeat``
      are within their thresholds.

    Rows are evaluated independently, so duplicate rows and null ids need no special handling. Null
    or empty texts have zero for all metrics and are not kept. Memory use scales only with the
    longest text.
    """
    metrics_df = with_text_columns(
        docs,
        _METRICS_SCHEMA,
        lambda batches: (_compute_metrics(texts, thresholds) for texts in batches),
    )
    n_words = col("n_words")
    covered_fraction = coalesce(try_divide("covered_chars", "word_chars"), lit(0.0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_word_percent * n_words
    )
    is_repetitive = (covered_fraction > thresholds.max_covered_fraction) | (
        col("longest_repeat") > thresholds.max_repeat_chars
    )
    flags = {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    return metrics_df.withColumns({"covered_fraction": covered_fraction, **flags})


def _compute_metrics(strings: pa.Array, thresholds: QualityThresholds) -> dict:
    texts = Texts.of(strings)
    words = texts.words()
    char_offsets = prefix_sums(words.spellings.code_points())
    text_ids, starts, ends = _maximal_repeats(words)
    repeat_chars = char_offsets[ends] - char_offsets[starts]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids, repeat_chars)

    def merge_repeats(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Offset spans by their text index so that spans from adjacent texts are not merged.
        span_starts, span_ends = merge_spans(
            (starts + text_ids)[mask], (ends + text_ids)[mask]
        )
        bounds = np.searchsorted(span_starts, words.bounds + np.arange(len(texts) + 1))
        return (
            span_starts - group_ids_from_bounds(bounds),
            span_ends - group_ids_from_bounds(bounds),
            bounds,
        )

    is_phrase = ends - starts >= WINDOW_WORDS
    span_starts, span_ends, bounds = merge_repeats(is_phrase)
    n_repeat_words = np.diff(prefix_sums(span_ends - span_starts)[bounds])
    span_starts, span_ends, bounds = merge_repeats(
        is_phrase | (repeat_chars >= thresholds.min_repeat_chars)
    )
    first_word = words.bounds[group_ids_from_bounds(bounds)]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(strings),
        "n_repeat_words": n_repeat_words,
        "covered_chars": np.diff(
            prefix_sums(char_offsets[span_ends] - char_offsets[span_starts])[bounds]
        ),
        "longest_repeat": longest_repeat,
        "repeats": lists(
            {"start": span_starts - first_word, "end": span_ends - first_word}, bounds
        ),
    }


def _maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and word span of every repeat not contained in a longer repeat."""
    vocabulary, codes = words.spellings.distinct()
    text_ids = group_ids_from_bounds(words.bounds)
    # Give each text a disjoint alphabet so that one suffix array can cover the whole batch.
    symbols = text_ids * len(vocabulary) + codes
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return text_ids[starts], starts, starts + repeat_lengths[starts]


def _count_duplicate_lines(strings: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(strings, "\n")
    distinct_lines, codes = Texts.of(lines.flatten()).distinct()
    has_word = pc.match_substring_regex(distinct_lines, r"[^\x20\x09-\x0D]")
    is_nonblank = has_word.to_numpy(zero_copy_only=False)[codes]
    text_ids = pc.list_parent_indices(lines).to_numpy()[is_nonblank]
    distinct_line_text_ids = sorted_distinct(
        text_ids * len(distinct_lines) + codes[is_nonblank]
    ) // len(distinct_lines)
    n_lines, n_distinct_lines = (
        np.bincount(ids, minlength=len(strings))
        for ids in (text_ids, distinct_line_text_ids)
    )
    return n_lines - n_distinct_lines


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and pass/fail flags for each document."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )
