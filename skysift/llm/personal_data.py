"""PII detection that bootstraps context patterns from matches of known formats.

Valid e-mail and IP addresses, card and phone numbers, and credentials are the seeds. Seeds and all
other identifier-like strings are the instance nodes of a bipartite graph, linked to the lexical
patterns around their mentions, such as ``call me at {}``. Each iteration scores patterns by the
confidence of their instances, then scores instances by their context patterns. Accepted instances
propagate confidence to new patterns in the next iteration, with damping at each step.

A plain word, such as ``jane_doe``, enters the graph through a reliable pattern. These patterns are
matched against all texts and rescored using every word that fills their slot, which filters out
generic patterns such as ``the {}``. Words from the remaining patterns are looked up in all texts
and scored on all their contexts, so an ordinary word that follows ``login:`` once is not flagged.

The graph is stored in Spark and is unaffected by duplicate documents. Only the patterns and words
to search for are collected to the driver, in batches.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    greatest,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skysift.functions.numeric import is_true
from skysift.llm.columns import (
    null_safe_left_join,
    text_bytes,
    temp_column_name,
    with_computed_columns,
    with_text_columns,
)
from skysift.llm.identifiers import (
    CANDIDATE_KIND,
    FORMAT_KINDS,
    KINDS,
    MIN_CANDIDATE_CHARS,
    PII_PREFILTER,
    Mention,
    context_patterns,
    find_mentions,
)
from skysift.llm.pattern_slots import SlotFinder, find_words, instance_of
from skysift.operators.joins import broadcast_if_small
from skysift.sources.dataset import read_table
from skysift.storage.scratch import materialize
from skysift.storage.workspace import Workspace, workspace

_MENTIONS_SCHEMA = """
    mentions array<struct<
        start: int, end: int, kind: string, instance: binary, context: array<string>
    >>
"""
_SLOT_SCHEMA = "instance binary, pattern string, is_candidate boolean, at_least long"
# Maximum number of patterns or words per scan of the texts. Larger sets need multiple scans.
_TERMS_PER_SCAN = 500_000


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control confidence propagation from the seeds."""

    iterations: int = 3
    # Minimum number of distinct trusted instances per pattern.
    min_support: int = 3
    # Pseudocount of non-PII instances added when scoring a pattern.
    smoothing: float = 1.0
    # Fraction of pattern confidence that an instance inherits. Limits semantic drift.
    damping: float = 0.9
    min_confidence: float = 0.5


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end`` and ``kind`` of each PII match.

    Spans are half-open code point offsets, sorted by start and then by kind: email, ip, card,
    phone, secret, number (a card or phone number adjoining other digits) and identifier (discovered
    through patterns). Seed spans can overlap each other; discovered spans never overlap any span.

    Null or empty texts have no spans, and identical texts get identical spans regardless of id.
    With too few seeds, no new identifiers are discovered but known formats are still detected.
    """
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    matches_prefilter = is_true(col("text").rlike(PII_PREFILTER.pattern))
    texts = docs.select("doc_id", "text").withColumns(
        {**join_keys, "suspect": matches_prefilter}
    )
    with workspace(docs.sparkSession, "personal-data") as ws:
        mentions = ws.store(_scan(texts.where("suspect"), find_mentions), "mentions")
        word_graph = _PlainWordGraph(texts, mentions.limit(0), settings, ws)
        trusted = _bootstrap_trusted_instances(mentions, word_graph, settings, ws)
        kind_order = array_position(lit(list(KINDS)), col("kind"))
        span = struct("start", kind_order.alias("order"), "end", "kind")
        sorted_spans = transform(
            array_sort(collect_set(span)), lambda s: s.dropFields("order")
        )
        trusted_mentions = mentions.union(word_graph.mentions).join(trusted, "instance")
        spans = trusted_mentions.groupBy(*join_keys, "suspect").agg(
            sorted_spans.alias("spans")
        )
        prefilter_spans = materialize(
            spans.where("suspect").drop("suspect"), "personal-spans"
        )
        # Most texts don't match the prefilter and few of those have spans, so broadcast the spans.
        other_spans = broadcast_if_small(
            spans.where("not suspect").drop("suspect"), "personal-word-spans"
        )
    joined = null_safe_left_join(
        docs.where(matches_prefilter), prefilter_spans, join_keys
    ).union(null_safe_left_join(docs.where(~matches_prefilter), other_spans, join_keys))
    return joined.withColumn("spans", coalesce("spans", array()))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans use the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    masked_col = temp_column_name()

    def mask_batches(batches: Iterator[pa.StructArray]) -> Iterator[dict]:
        for batch in batches:
            yield {
                masked_col: [
                    _mask_spans(**row) if row else None for row in batch.to_pylist()
                ]
            }

    text_with_spans = when(
        size("spans") > 0, struct(text_bytes().alias("text"), "spans")
    )
    redacted = with_computed_columns(
        docs, text_with_spans, f"{masked_col} string", mask_batches
    )
    return redacted.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _scan(texts: DataFrame, matcher: Callable[[str], list[Mention]]) -> DataFrame:
    def scan_partition(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for batch in batches:
            yield {
                "mentions": [
                    _extract_mentions(text.decode(), matcher)
                    for text in batch.to_pylist()
                ]
            }

    scanned = with_text_columns(texts, _MENTIONS_SCHEMA, scan_partition)
    return scanned.select("doc_id", "text_hash", "suspect", inline("mentions"))


def _extract_mentions(
    text: str, matcher: Callable[[str], list[Mention]]
) -> list[tuple]:
    return [
        (
            *mention,
            instance_of(text[mention.start : mention.end]),
            context_patterns(text, mention),
        )
        for mention in matcher(text)
    ]


class _PlainWordGraph:
    """Subgraph of plain words (no digit or at sign), extended as reliable patterns are found."""

    def __init__(
        self,
        texts: DataFrame,
        empty_mentions: DataFrame,
        settings: BootstrapSettings,
        ws: Workspace,
    ):
        self._texts = texts
        self._bootstrap = settings
        self._work = ws
        self._slots = texts.sparkSession.createDataFrame([], _SLOT_SCHEMA).limit(0)
        self._complete = self._slots.select("pattern")
        self.mentions = empty_mentions
        self.uses = _explode_context_patterns(empty_mentions)

    def discover(self, edges: DataFrame, scored_patterns: DataFrame) -> DataFrame:
        """Return accepted words with their confidence, appending new mentions to ``mentions``."""
        patterns = self._reliable(edges, scored_patterns)
        pending = patterns.join(self._complete, "pattern", "anti").select(
            "pattern", "capacity"
        )
        for batch in _iter_batches(self._work.store(pending, "new-patterns")):
            slots = self._slots.union(_fill_slots(self._texts, dict(batch)))
            self._slots = self._work.store(slots.distinct(), "slots")
            patterns = self._reliable(edges, scored_patterns)
        # Scans for other patterns may have stopped early, so rescan those if they become reliable.
        self._complete = self._complete.union(patterns.select("pattern"))
        candidates = self._slots.where("is_candidate").join(patterns, "pattern", "semi")
        new_words = candidates.select("instance").subtract(
            self.mentions.select("instance")
        )
        for batch in _iter_batches(self._work.store(new_words, "new-words")):
            matcher = partial(
                find_words, instances={bytes(row.instance) for row in batch}
            )
            mentions = self._work.store(_scan(self._texts, matcher), "word-mentions")
            self.mentions = self.mentions.union(mentions)
            self.uses = self.uses.union(
                self._work.store(_explode_context_patterns(mentions), "word-uses")
            )
        return _score_instances(self.uses, patterns, self._bootstrap)

    def _reliable(self, edges: DataFrame, scored_patterns: DataFrame) -> DataFrame:
        """Return the patterns that stay reliable when the words found so far count as instances."""
        settings = self._bootstrap
        known_edges = self._slots.drop("is_candidate").unionByName(
            edges, allowMissingColumns=True
        )
        instance_count = greatest(count("instance"), F.max("at_least")).alias(
            "instances"
        )
        reliability = col("total") / (col("instances") + settings.smoothing)
        # Above this instance count, a pattern's damped reliability falls below min_confidence.
        capacity = try_divide(
            settings.damping * col("total"), lit(settings.min_confidence)
        )
        capacity = coalesce(capacity + 1, lit(float("inf")))
        reliable_patterns = (
            scored_patterns.join(
                known_edges.distinct().groupBy("pattern").agg(instance_count), "pattern"
            )
            .withColumns({"reliability": reliability, "capacity": capacity})
            .where(
                F.round(settings.damping * col("reliability"), 9)
                >= settings.min_confidence
            )
        )
        return self._work.store(reliable_patterns, "word-patterns")


def _explode_context_patterns(mentions: DataFrame) -> DataFrame:
    contexts = mentions.select("instance", "context").distinct()
    return contexts.withColumn("pattern", explode_outer("context"))


def _iter_batches(df: DataFrame) -> Iterator[list[Row]]:
    row_iter = df.toLocalIterator()
    while batch := list(islice(row_iter, _TERMS_PER_SCAN)):
        yield batch


def _fill_slots(texts: DataFrame, capacities: dict[str, float]) -> DataFrame:
    """Return each pattern's slot words per partition, or only a count once it exceeds capacity."""
    schema = to_arrow_schema(StructType.fromDDL(_SLOT_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SlotFinder(capacities)
        words_by_pattern = defaultdict(set)
        over_capacity = []
        for text in (text for batch in batches for text in batch["text"]):
            for pattern, word in finder.find(text.as_py().decode()):
                words_by_pattern[pattern].add(word)
                if len(words_by_pattern[pattern]) > capacities[pattern]:
                    finder.discard(pattern)
                    over_capacity.append(
                        {
                            "pattern": pattern,
                            "at_least": len(words_by_pattern.pop(pattern)),
                        }
                    )
        slots = [
            {
                "instance": instance_of(word),
                "pattern": pattern,
                "is_candidate": len(word) >= MIN_CANDIDATE_CHARS,
            }
            for pattern, words in words_by_pattern.items()
            for word in words
        ]
        yield pa.RecordBatch.from_pylist(over_capacity + slots, schema)

    return texts.select(text_bytes().alias("text")).mapInArrow(
        scan_partition, _SLOT_SCHEMA
    )


def _bootstrap_trusted_instances(
    mentions: DataFrame,
    word_graph: _PlainWordGraph,
    settings: BootstrapSettings,
    ws: Workspace,
) -> DataFrame:
    """Return the seeds and discovered instances with their confidence scores.

    Stops early if an iteration discovers nothing, since the next would start from the same seeds.
    """
    is_seed = col("kind") != CANDIDATE_KIND
    contexts = ws.store(
        mentions.groupBy("instance", "context").agg(F.max(is_seed).alias("is_seed")),
        "contexts",
    )
    seeds = contexts.where("is_seed").select("instance", lit(1.0).alias("confidence"))
    occurrences = contexts.withColumn("pattern", explode_outer("context"))
    initial_edges = ws.store(
        occurrences.select("instance", "pattern").dropna().distinct(), "edges"
    )
    trusted = ws.store(seeds.distinct(), "instances")
    n_seeds = trusted.count()
    for _ in range(settings.iterations):
        accepted_words = word_graph.uses.join(trusted, "instance", "semi")
        edges = initial_edges.union(
            accepted_words.select("instance", "pattern").dropna().distinct()
        )
        patterns = ws.store(_score_patterns(edges, trusted, settings), "patterns")
        discovered = _score_instances(
            occurrences.where(~col("is_seed")), patterns, settings
        )
        by_instance = (
            seeds.union(discovered)
            .union(word_graph.discover(edges, patterns))
            .groupBy("instance")
        )
        trusted = ws.store(
            by_instance.agg(F.max("confidence").alias("confidence")), "instances"
        )
        if trusted.count() == n_seeds:
            break
    return trusted


def _score_patterns(
    edges: DataFrame, trusted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score pattern reliability as the smoothed mean confidence of its distinct instances."""
    reliability = F.sum("confidence") / (count("*") + settings.smoothing)
    return (
        edges.join(trusted, "instance", "left")
        .groupBy("pattern")
        .agg(
            reliability.alias("reliability"),
            count("confidence").alias("support"),
            F.sum("confidence").alias("total"),
        )
        .where(col("support") >= settings.min_support)
    )


def _score_instances(
    occurrences: DataFrame, patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score instances by the damped mean of each context's maximum pattern reliability."""
    # Round so that floating-point summation order cannot change the result at the threshold.
    confidence = F.round(settings.damping * avg("best"), 9)
    return (
        occurrences.join(patterns, "pattern", "left")
        .groupBy("instance", "context")
        .agg(coalesce(F.max("reliability"), lit(0.0)).alias("best"))
        .groupBy("instance")
        .agg(confidence.alias("confidence"))
        .where(col("confidence") >= settings.min_confidence)
    )


def _mask_spans(text: bytes, spans: list[dict]) -> str:
    decoded, parts, cursor = text.decode(), [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [decoded[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + decoded[cursor:]


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts by kind, known-format span digest and full span list."""
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ],
        sha2(_format_spans(_filter_spans_by_kind(*FORMAT_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
        size(_filter_spans_by_kind(CANDIDATE_KIND)).cast("long").alias("n_discovered"),
    )
