"""Toxicity scoring from passages whose words are far more likely in toxic than in clean documents.

Each word is scored by its log-odds under a Dirichlet prior (Monroe et al., 2008), minus a small
penalty that gives ordinary text a negative expected score. A linear-time scan finds all
maximal-scoring segments of a text (Ruzzo and Tompa, 1999). In clean text, segment scores follow an
extreme-value distribution: ``n`` words contain about ``n * K * exp(-lambda * S)`` segments scoring
at least ``S`` (Karlin and Altschul, 1990). This E-value separates significant passages from chance
regardless of text length. The surprisal of all segments is summed, and Platt scaling converts the
sum to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    crc32,
    desc,
    exp,
    expm1,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from skysift.llm.arrays import group_ids_from_bounds, prefix_sums, sorted_distinct
from skysift.llm.columns import (
    BATCH_BYTES,
    text_bytes,
    with_computed_columns,
    with_text_columns,
)
from skysift.llm.shingles import shingle_hashes
from skysift.llm.texts import PUNCTUATION, WHITESPACE, Texts, Words, by_text_size, lists
from skysift.sources.dataset import read_table
from skysift.storage.workspace import Workspace, workspace

_SEGMENTS_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, score: double>>"
)
# Prior pseudo-count per word, in documents, split between the two classes in proportion to size.
_PRIOR_MASS = 4.0
# Log-odds are shrunk towards zero by this many standard errors.
_LOG_ODDS_SHRINKAGE = 1.0
# Subtracted from every word's score so that passages do not extend past the toxic words.
_WORD_PENALTY = 0.25
# Stem prefix length. Each word is also counted by its stem, and scored by it when the stem is more
# informative. Inflections that are rare in training then share the evidence of related forms.
_STEM_CHARS = 4
_DEDUP_SHINGLE_WORDS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Word statistics, extreme-value parameters for clean text, and Platt scaling coefficients."""

    words: pa.Array
    # Clean and toxic document frequencies per word, and their totals over all words.
    counts: np.ndarray
    totals: np.ndarray
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


class Segment(NamedTuple):
    """A half-open index range, with the cumulative score before and after it."""

    start: int
    end: int
    low: float
    high: float
    # Index of the nearest earlier segment with a smaller ``low``. These links keep the scan linear.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in order, using the Ruzzo-Tompa algorithm."""
    cumulative = prefix_sums(scores)
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    lows = cumulative[positive_indices].tolist()
    highs = cumulative[positive_indices + 1].tolist()
    for position, low, high in zip(positive_indices.tolist(), lows, highs):
        start, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = segments[prev_idx].lower
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            prev_segment = segments[prev_idx]
            del segments[prev_idx:]
            start = prev_segment.start
            low = prev_segment.low
            prev_idx = prev_segment.lower
        segments.append(Segment(start, position + 1, low, high, prev_idx))
    return segments


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a ``toxic`` value of 1 or 0 in ``labels``.

    At most ``max_examples`` labels are sampled by a hash of ``doc_id``, and the model keeps the
    ``max_words`` most informative words. Null labels are ignored, and a document with conflicting
    labels is treated as toxic. Exact duplicates and most near-duplicates count once. With no toxic
    examples, the model finds no passages and scores every text 0.
    """
    sample = (
        labels.groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with workspace(docs.sparkSession, "toxicity") as work:
        sample = work.store(
            _deduplicate_examples(_with_texts(sample, docs)), "examples"
        )
        examples = _with_texts(sample, docs).select(text_bytes().alias("text"), "toxic")
        model = _fit_word_stats(examples, max_words, work)

        def scan(batches: Iterator[pa.StructArray]) -> Iterator[dict]:
            for batch in by_text_size(
                map(pa.RecordBatch.from_struct_array, batches), BATCH_BYTES
            ):
                yield _find_segments(batch["text"], model, batch["toxic"].to_numpy())

        segmented = with_computed_columns(
            examples, struct("text", "toxic"), _SEGMENTS_SCHEMA, scan
        )
        segmented = work.store(segmented.drop("text"), "segments")
        return _fit_platt_scaling(
            segmented, _fit_extreme_value_params(segmented, model)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Add ``n_words``, a ``score`` from 0 to 1, and the statistically significant ``passages``.

    Each passage has a half-open span of code points, a ``score`` and an ``e_value``. A document's
    score depends only on its text, so identical texts get identical scores. Null or empty text has
    no passages and the minimum score. No shuffle is required.
    """
    segmented = with_text_columns(
        docs,
        _SEGMENTS_SCHEMA,
        lambda batches: (_find_segments(texts, model) for texts in batches),
    )
    passages = transform(
        "passages", lambda p: p.withField("e_value", exp(_log_e_value(p, model)))
    )
    return segmented.withColumns(
        {
            "score": 1 / (1 + exp(-(model.intercept + model.slope * _evidence(model)))),
            "passages": F.filter(
                passages, lambda passage: passage["e_value"] <= max_e_value
            ),
        }
    )


def _tokenize(texts: Texts) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, the token vocabulary, and a 2 x n array of word and stem token IDs."""
    words = texts.words(WHITESPACE + PUNCTUATION)
    distinct_words, codes = words.spellings.distinct()
    stripped = pc.replace_substring_regex(
        distinct_words.cast(pa.string()), r"\p{P}+", ""
    )
    lowered = pc.utf8_lower(stripped)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(lowered, 0, _STEM_CHARS), "-", ""
    )
    tokens = pa.concat_arrays([lowered, stems]).dictionary_encode()
    return words, tokens.dictionary, tokens.indices.to_numpy().reshape(2, -1)[:, codes]


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return toxic-to-clean log-odds shrunk towards zero. The last axis of ``counts`` is the class."""
    class_priors = (totals + 1) / (totals.sum() + 2)
    posterior = counts + _PRIOR_MASS * class_priors
    log_rates = np.log(posterior / class_priors)
    log_odds = log_rates[..., 1] - log_rates[..., 0]
    shrinkage = _LOG_ODDS_SHRINKAGE * np.sqrt((1 / posterior).sum(axis=-1))
    return np.sign(log_odds) * np.maximum(np.abs(log_odds) - shrinkage, 0)


def _find_segments(
    strings: pa.Array, model: ToxicityModel, labels: np.ndarray | None = None
) -> dict:
    """Find each text's maximal-scoring segments. Labelled training texts use leave-one-out counts."""
    texts = Texts.of(strings)
    words, vocab, codes = _tokenize(texts)
    model_indices = pc.index_in(vocab, model.words).fill_null(-1).to_numpy()
    counts = np.vstack([model.counts, [0, 0]])[model_indices]
    if labels is None:
        log_odds = _log_odds(counts, model.totals)[codes]
    else:
        loo_counts = np.maximum(counts - np.eye(2)[:, None], 0)
        log_odds = _log_odds(loo_counts, model.totals)[
            labels[group_ids_from_bounds(words.bounds)], codes
        ]
    scores = (
        np.where(np.abs(log_odds[0]) >= np.abs(log_odds[1]), *log_odds) - _WORD_PENALTY
    )
    segments = [
        (text_id, segment.start, segment.end - 1, segment.high - segment.low)
        for text_id in sorted_distinct(group_ids_from_bounds(words.bounds)[scores > 0])
        for segment in maximal_segments(
            scores[words.bounds[text_id] : words.bounds[text_id + 1]]
        )
    ]
    segments = np.array(
        segments, [("text", int), ("first", int), ("last", int), ("score", float)]
    )
    first_word = words.bounds[segments["text"]]
    text_start = texts.bounds[segments["text"]]
    continuations = np.flatnonzero(texts.continuations())

    def to_code_point_offsets(pos: np.ndarray) -> np.ndarray:
        return (
            pos
            - text_start
            - np.diff(np.searchsorted(continuations, [text_start, pos]), axis=0)[0]
        )

    passages = {
        "start": to_code_point_offsets(words.starts[first_word + segments["first"]]),
        "end": to_code_point_offsets(words.ends[first_word + segments["last"]]),
        "score": segments["score"],
    }
    bounds = np.searchsorted(segments["text"], np.arange(len(texts) + 1))
    return {"n_words": np.diff(words.bounds), "passages": lists(passages, bounds)}


def _with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the sample to its texts, broadcasting the bounded sample to avoid shuffling ``docs``."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash so that duplicated texts do not skew word counts."""

    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in batches:
            hashes, bounds = shingle_hashes(texts, _DEDUP_SHINGLE_WORDS)
            min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(
                min_hashes, group_ids_from_bounds(bounds), hashes.view(np.int64)
            )
            yield {"family": min_hashes}

    grouped = with_text_columns(examples, "family long", compute_minhash).groupBy(
        "family", "toxic"
    )
    return grouped.agg(F.min("doc_id").alias("doc_id")).drop("family")


def _fit_word_stats(
    examples: DataFrame, max_words: int, work: Workspace
) -> ToxicityModel:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, 4 * BATCH_BYTES):
            words, vocab, codes = _tokenize(Texts.of(batch["text"]))
            occurrences = group_ids_from_bounds(words.bounds) << 32 | codes
            text_ids, token_ids = np.divmod(sorted_distinct(occurrences.ravel()), 2**32)
            freqs = np.bincount(
                2 * token_ids + batch["toxic"].to_numpy()[text_ids],
                minlength=2 * len(vocab),
            )
            yield pa.record_batch(
                {"word": vocab, "clean": freqs[::2], "toxic": freqs[1::2]}
            )

    sum_exprs = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = examples.mapInArrow(
        count_doc_frequencies, "word string, clean long, toxic long"
    )
    counts = work.store(counts.groupBy("word").agg(*sum_exprs), "words")
    totals = np.array([total or 0 for total in counts.agg(*sum_exprs).first()])

    def compute_weights(batches: Iterator[pa.ListArray]) -> Iterator[dict]:
        for batch in batches:
            yield {
                "weight": np.abs(
                    _log_odds(batch.flatten().to_numpy().reshape(-1, 2), totals)
                )
            }

    top_words = (
        with_computed_columns(
            counts, array("clean", "toxic"), "weight double", compute_weights
        )
        .filter(col("weight") > 0)
        .orderBy(desc("weight"), "word")
        .limit(max_words)
        .toArrow()
    )
    class_counts = np.column_stack(
        [top_words["clean"].to_numpy(), top_words["toxic"].to_numpy()]
    )
    return ToxicityModel(top_words["word"].combine_chunks(), class_counts, totals)


def _fit_extreme_value_params(
    segmented: DataFrame, model: ToxicityModel
) -> ToxicityModel:
    """Fit K and lambda to the segments of clean examples.

    Add-one smoothing makes lambda default to its theoretical value of 1.
    """
    total_score = aggregate("passages.score", lit(0.0), lambda acc, score: acc + score)
    clean = segmented.filter(col("toxic") == 0)
    sums = clean.agg(
        F.sum("n_words"), F.sum(size("passages")), F.sum(total_score)
    ).first()
    num_words, num_segments, total_score = (1 + (total or 0) for total in sums)
    return replace(
        model, rate=num_segments / num_words, decay=num_segments / total_score
    )


def _log_e_value(passage: Column, model: ToxicityModel) -> Column:
    return log(col("n_words") * model.rate) - model.decay * passage["score"]


def _evidence(model: ToxicityModel) -> Column:
    """Return ``log1p`` of the total surprisal (negative log p-value) of a text's segments."""

    def add_surprisal(acc: Column, passage: Column) -> Column:
        log_e = _log_e_value(passage, model)
        # A tiny E-value approximates its p-value, so use it directly to avoid underflow.
        return acc - when(log_e < -30, log_e).otherwise(log(-expm1(-exp(log_e))))

    return log1p(aggregate("passages", lit(0.0), add_surprisal))


def _fit_platt_scaling(segmented: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the evidence, using Newton's method."""
    histogram = (
        segmented.groupBy(F.round(_evidence(model), 2), "toxic").count().collect()
    )
    evidence, label, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    num_toxic = counts @ label
    num_clean = counts @ (1 - label)
    if not num_toxic:
        return replace(model, intercept=-np.inf)
    target = np.where(label, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([np.ones(len(counts)), evidence])
    coef = np.zeros(2)
    for _ in range(100):
        predicted = np.exp(-np.logaddexp(0, -features @ coef))
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        coef += np.linalg.solve(
            hessian + np.eye(2), features.T @ (counts * (target - predicted))
        )
    return replace(model, intercept=float(coef[0]), slope=max(0.0, float(coef[1])))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )
