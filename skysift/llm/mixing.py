"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are counted per cell, that is, per combination of the margins' values. Iterative proportional
fitting (Deming and Stephan, 1940) then scales the cell weights to each margin's targets in turn
until they converge. A cell's sampling probability is its weight capped at 1, so the shortfall of a
saturated cell is redistributed to the other cells in later iterations.

Only DataFrame functions are used. Documents are read twice, and only the cells are iterated over.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skysift.llm.columns import null_safe_left_join, temp_column_name
from skysift.operators.joins import broadcast_if_small
from skysift.sources.dataset import read_table
from skysift.storage.workspace import Workspace, workspace


@dataclass(frozen=True)
class Margin:
    """Target distribution of tokens over the values of one column.

    ``weights`` are relative, and unlisted values get a zero share. Without weights, a value's share
    is proportional to ``tokens ** exponent``: 1 keeps the natural distribution and 0 is uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0


# Upweight small sources, languages and topics without making the distribution uniform.
TEMPERED_MARGINS = (
    Margin("topic", exponent=0.85),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)

# Topic keywords, for corpora that have no topic labels.
TOPIC_WORDS = {
    "commerce": ("price", "shipping", "discount", "checkout", "invoice"),
    "computing": ("software", "server", "password", "token", "database"),
    "health": ("patient", "symptoms", "treatment", "disease", "clinical"),
    "legal": ("license", "licensed", "copyright", "rights", "liability"),
    "science": ("experiment", "hypothesis", "theorem", "molecule", "equation"),
}

_SWEEPS_PER_STEP = 2
# Without a cap, infeasible targets would push the weights of saturated cells to infinity.
_MAX_WEIGHT = 1e6


def with_tokens_and_topic(
    docs: DataFrame, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Add ``n_tokens``, the count of words split on whitespace and punctuation, and ``topic``.

    The topic is the one with the most distinct keyword matches, or ``general`` if there are none.
    Ties go to the alphabetically last topic. A null text has no tokens.
    """
    words_col = temp_column_name()
    matches_col = temp_column_name()
    all_keywords = lit([word for keywords in topic_words.values() for word in keywords])
    topic_scores = [
        struct(
            size(array_intersect(matches_col, lit(list(keywords)))).alias("hits"),
            lit(topic).alias("topic"),
        )
        for topic, keywords in topic_words.items()
    ]
    topic = when(
        size(matches_col) > 0, array_max(array(*topic_scores))["topic"]
    ).otherwise("general")
    lower_text = lower(coalesce("text", lit("")))
    return (
        docs.withColumn(
            words_col, regexp_extract_all(lower_text, lit(r"[^\s\p{Punct}]+"), 0)
        )
        .withColumn("n_tokens", size(words_col).cast("long"))
        .withColumn(matches_col, array_intersect(words_col, all_keywords))
        .withColumn("topic", topic)
        .drop(words_col, matches_col)
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin] = TEMPERED_MARGINS,
    budget_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 40,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``sampled`` flag.

    In expectation, the sample holds ``budget_share`` of all ``n_tokens`` and matches every margin.
    Sampling is without replacement, so a value with fewer tokens than its target is kept in full.
    Fitting stops when no probability's relative change exceeds ``tolerance``. If targets conflict,
    the last margin takes precedence.

    Null is treated as a regular margin value, and null or negative token counts are treated as 0.
    A cell without tokens has probability 0. Sampling uses a hash of the seed, id and text, so it is
    deterministic across retries and duplicate rows get the same result.
    """
    keys = {f"value_{i}": col(margin.column) for i, margin in enumerate(margins)}
    token_count = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    cells = docs.groupBy(*[value.alias(name) for name, value in keys.items()]).agg(
        token_count
    )
    with workspace(docs.sparkSession, "mixing") as work:
        cells = work.store(cells.filter(col("tokens") > 0), "cells")
        cells = _with_targets(cells, margins, budget_share, work)
        fitted = _rake(cells, len(margins), tolerance, max_iterations, work)
        probabilities = broadcast_if_small(
            fitted.select(*keys, _sampling_probability().alias("probability")),
            "mixture",
        )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    probability = coalesce("probability", lit(0.0))
    return null_safe_left_join(docs, probabilities, keys).withColumns(
        {"probability": probability, "sampled": uniform_draw < probability}
    )


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _margin_sum(values: Column, margin_index: int) -> Column:
    return F.sum(values).over(Window.partitionBy(f"value_{margin_index}"))


def _with_targets(
    cells: DataFrame, margins: Sequence[Margin], budget_share: float, work: Workspace
) -> DataFrame:
    """Add each cell's initial weight and, for every margin, the target token count of its value."""
    for i, margin in enumerate(margins):
        available_tokens = _margin_sum(col("tokens"), i)
        if margin.weights is None:
            target_weight = F.pow(available_tokens, margin.exponent)
        else:
            weight_cases = [
                when(col(f"value_{i}").eqNullSafe(value), float(weight))
                for value, weight in margin.weights.items()
            ]
            target_weight = coalesce(*weight_cases, lit(0.0))
        # Prorate each value's weight across its cells, so a sum over cells counts each value once.
        cells = cells.withColumns(
            {
                f"target_{i}": target_weight,
                f"part_{i}": target_weight * col("tokens") / available_tokens,
            }
        )
    cells = work.store(cells, "targets")
    prorated_cols = [f"part_{i}" for i in range(len(margins))]
    total_tokens, *weight_totals = cells.agg(
        *map(F.sum, ["tokens", *prorated_cols])
    ).first()
    targets = {
        f"target_{i}": col(f"target_{i}")
        * (budget_share * total_tokens / total if total else 0.0)
        for i, total in enumerate(weight_totals)
    }
    return cells.drop(*prorated_cols).withColumns(
        {**targets, "weight": lit(float(budget_share))}
    )


def _rake(
    cells: DataFrame,
    num_margins: int,
    tolerance: float,
    max_iterations: int,
    work: Workspace,
) -> DataFrame:
    for iteration in range(1, max_iterations + 1):
        cells = cells.withColumn("earlier", _sampling_probability())
        for i in range(num_margins):
            expected_tokens = _margin_sum(_sampling_probability() * col("tokens"), i)
            scale = coalesce(try_divide(f"target_{i}", expected_tokens), lit(0.0))
            cells = cells.withColumn(
                "weight", least(col("weight") * scale, lit(_MAX_WEIGHT))
            )
        if iteration % _SWEEPS_PER_STEP == 0:
            cells = work.store(cells, "weights")
            exceeds_tolerance = F.abs(
                _sampling_probability() - col("earlier")
            ) > tolerance * col("earlier")
            if cells.filter(exceeds_tolerance).isEmpty():
                break
    return cells


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and sampled flag for a tempered 50% token mixture."""
    mixed = sample_mixture(
        with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    )
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )
