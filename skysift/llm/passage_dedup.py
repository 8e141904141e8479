"""Suffix-array deduplication: remove repeated passages and keep the first occurrence.

A byte is removed when a window covering it also occurs earlier in the corpus, that is, when the
longest previous factor at the window's start is at least the window width. The suffix array of the
full corpus is never built:

1. Split texts into chunks and partition them into buckets by anchor. Suffixes that match for a
   whole window have the same anchor, so they land in the same bucket.
2. Deduplicate chunks before the shuffle. Detect anchors that would still skew a bucket by counting,
   and partition their windows individually.
3. Sort the suffixes in each bucket and compute their longest previous factors from the previous and
   next smaller positions in that order.
4. Join the resulting spans back to their documents and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, sha2, struct

from skysift.llm.arrays import (
    merge_spans,
    group_ids_from_bounds,
    concat_ranges,
    run_starts,
    prefix_sums,
    mix64,
)
from skysift.llm.columns import (
    null_safe_left_join,
    estimate_num_blocks,
    text_bytes,
    with_computed_columns,
)
from skysift.llm.stretches import MIN_WIDTH, split_into_chunks
from skysift.llm.suffix_arrays import longest_previous_factors
from skysift.llm.texts import Texts, balanced_slices, by_text_size, lists
from skysift.sources.dataset import read_table
from skysift.storage.scratch import materialize
from skysift.storage.workspace import workspace

# Target bytes of text per bucket, and per input batch during partitioning.
_BUCKET_BYTES = 4 * 2**20
# Load is measured per slot rather than per bucket, so a hot anchor flags few others as skewed.
_SLOTS_PER_BUCKET = 64
# Number of windows materialized in memory at a time.
_WINDOWS_AT_ONCE = 2**17

# The variant is a checksum of the text. It distinguishes different texts that share a doc_id.
_CORPUS_ORDER = [
    ("doc_id", "ascending"),
    ("variant", "ascending"),
    ("start", "ascending"),
]
_SPANS_SCHEMA = "doc_id long, variant int, start int, length int"
_SPAN_COLUMNS = ["doc_id", "variant", "start", "length"]
# A chunk with null text is a span that is already known to be a duplicate.
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "length": pa.int32(),
        "anchor": pa.uint64(),
        "text": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, width: int = 100, num_passes: int = 2
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Substrings never cross documents, may overlap, and are matched against the original input. Adds
    ``removed``, the maximal removed runs as half-open byte spans, and ``kept``, the remaining
    bytes. A removal can split a multi-byte character.

    Nothing is removed from null, empty or short texts. A row with a null ``doc_id`` cannot be
    ordered, so it is left intact and affects no other row. Rows with the same id and text are one
    document and get the same result. Different texts with the same id are ordered by checksum.

    Chunks take about twice the bytes of the text. Buckets are processed in ``num_passes`` passes,
    each of which rereads the texts and needs disk space only for its own buckets.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"width must be at least {MIN_WIDTH} bytes")
    keys = {"doc_id": col("doc_id").cast("long"), "variant": F.hash("text")}
    texts = docs.select(
        *[key.alias(name) for name, key in keys.items()], text_bytes().alias("text")
    ).filter(col("doc_id").isNotNull())
    with workspace(docs.sparkSession, "passages") as work:
        layout = _BucketLayout(
            width, estimate_num_blocks(docs, _BUCKET_BYTES), num_passes
        )
        layout = replace(layout, crowded=_find_skewed_slots(texts, layout))
        spans_by_pass = [
            work.store(_find_repeated_spans(texts, layout, pass_index), "spans")
            for pass_index in range(num_passes)
        ]
        removed = collect_list(struct("start", "length")).alias("removed")
        spans = materialize(
            reduce(DataFrame.union, spans_by_pass).groupBy(*keys).agg(removed),
            "repeats",
        )
    return with_computed_columns(
        null_safe_left_join(docs, spans, keys),
        struct(text_bytes().alias("text"), "removed"),
        "removed array<struct<start: long, end: long>>, kept binary",
        _remove_spans,
    )


@dataclass(frozen=True)
class _BucketLayout:
    """Partitioning of suffixes into buckets. Affects load balance, never the result."""

    width: int
    buckets: int
    waves: int
    crowded: tuple[int, ...] = ()

    def slots(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors % (self.buckets * _SLOTS_PER_BUCKET)).astype(np.int64)

    def heavy_loads(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-batch window counts for slots with more than half a skewed slot's share."""
        for docs in by_text_size(batches, _BUCKET_BYTES):
            chunks = split_into_chunks(Texts.of(docs["text"]), self.width)
            slots, inverse = np.unique(self.slots(chunks.anchor), return_inverse=True)
            window_counts = np.bincount(inverse, chunks.windows).astype(np.int64)
            is_heavy = window_counts > window_counts.sum() / (8 * self.buckets)
            yield pa.record_batch(
                {"slot": slots[is_heavy], "windows": window_counts[is_heavy]}
            )

    def parcels(
        self, pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the compressed shuffle payloads for the buckets of one pass."""
        skewed_slots = np.array(self.crowded, np.int64)
        for table in self._stretch_tables(pass_index, batches):
            is_skewed = np.isin(self.slots(table["anchor"].to_numpy()), skewed_slots)
            skewed_chunks, skewed_duplicates = _deduplicate_chunks(
                table.filter(is_skewed)
            )
            yield self._pack(
                [*_deduplicate_chunks(table.filter(~is_skewed)), skewed_duplicates]
            )
            for row_slice in balanced_slices(
                skewed_chunks["length"].to_numpy(), _WINDOWS_AT_ONCE
            ):
                yield self._pack(
                    _deduplicate_chunks(
                        _explode_windows(skewed_chunks[row_slice], self.width)
                    )
                )

    def _stretch_tables(
        self, pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        for docs in by_text_size(batches, _BUCKET_BYTES):
            texts = Texts.of(docs["text"])
            chunks = split_into_chunks(texts, self.width)
            chunk_idx = np.flatnonzero(
                chunks.anchor % self.buckets % self.waves == pass_index
            )
            for row_slice in balanced_slices(
                chunks.windows[chunk_idx] + self.width, 4 * _BUCKET_BYTES
            ):
                text_idx, start, window_counts, anchor = (
                    field[chunk_idx[row_slice]] for field in chunks
                )
                length = window_counts + self.width - 1
                columns = {
                    "doc_id": docs["doc_id"].take(text_idx),
                    "variant": docs["variant"].take(text_idx),
                    "start": start - texts.bounds[text_idx],
                    "length": length,
                    "anchor": anchor,
                    "text": _slice_bytes(texts.data, start, start + length),
                }
                yield pa.table(columns, _CHUNK_SCHEMA)

    def _pack(self, tables: list[pa.Table]) -> pa.RecordBatch:
        """Serialize one compressed payload per bucket. Plain rows would use twice the disk."""
        table = pa.concat_tables(tables)
        bucket_ids = (table["anchor"].to_numpy() % self.buckets).astype(np.int64)
        table = table.take(np.argsort(bucket_ids, kind="stable")).combine_chunks()
        buckets, sizes = np.unique(bucket_ids, return_counts=True)
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(table.slice(start, size).to_batches()[0].serialize())
            for start, size in zip(prefix_sums(sizes).tolist(), sizes.tolist())
        ]
        return pa.record_batch(
            {"bucket": buckets, "parcel": pa.array(payloads, pa.binary())}
        )


def _find_repeated_spans(
    texts: DataFrame, layout: _BucketLayout, pass_index: int
) -> DataFrame:
    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _search_bucket(batches, layout.width):
            yield from spans.select(_SPAN_COLUMNS).to_batches()

    payloads = texts.mapInArrow(
        partial(layout.parcels, pass_index), "bucket long, parcel binary"
    )
    return payloads.groupBy("bucket").applyInArrow(find_spans, _SPANS_SCHEMA)


def _find_skewed_slots(texts: DataFrame, layout: _BucketLayout) -> tuple[int, ...]:
    """Return at most ``8 * buckets`` slots, including all that would fill a quarter of a bucket.

    Batches report only their heavy slots, which undercounts a slot by at most 1/8 of a bucket.
    """
    loads = texts.mapInArrow(layout.heavy_loads, "slot long, windows long")
    totals = loads.groupBy("slot").agg(F.sum("windows").alias("windows"))
    return tuple(
        row.slot for row in totals.filter(col("windows") > _BUCKET_BYTES // 8).collect()
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _window_starts(texts: Texts, width: int) -> np.ndarray:
    return concat_ranges(texts.bounds[:-1], np.diff(texts.bounds) - width + 1)


def _window_spans(
    table: pa.Table, texts: Texts, starts: np.ndarray, width: int
) -> dict:
    """Map window start offsets in the concatenated chunk texts to document spans."""
    chunk_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    return {
        "doc_id": table["doc_id"].take(chunk_idx),
        "variant": table["variant"].take(chunk_idx),
        "start": table["start"].to_numpy()[chunk_idx]
        + starts
        - texts.bounds[chunk_idx],
        "length": np.full(len(starts), width),
    }


def _explode_windows(table: pa.Table, width: int) -> pa.Table:
    """Emit each window as its own chunk, using the hash of all its bytes as the anchor."""
    texts = Texts.of(table["text"])
    starts = _window_starts(texts, width)
    windows = _slice_bytes(texts.data, starts, starts + width)
    anchors = np.fromiter(
        map(xxhash.xxh3_64_intdigest, windows), np.uint64, len(windows)
    )
    spans = _window_spans(table, texts, starts, width)
    return pa.table({**spans, "anchor": anchors, "text": windows}, _CHUNK_SCHEMA)


def _deduplicate_chunks(table: pa.Table) -> list[pa.Table]:
    """Return each chunk's first occurrence and the spans of its duplicates, in corpus order."""
    table = table.sort_by(_CORPUS_ORDER)
    _, codes = Texts.of(table["text"]).distinct()
    is_first = run_starts(np.maximum.accumulate(codes))
    # A duplicate input row yields the same chunk at the same position, which is not a repeat.
    is_new_position = np.any(
        [run_starts(table[name].to_numpy()) for name, _ in _CORPUS_ORDER], axis=0
    )
    duplicates = table.select(_SPAN_COLUMNS).filter(is_new_position & ~is_first)
    return [table.filter(is_first), _merge_overlapping_spans(duplicates)]


def _merge_overlapping_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping spans, given in corpus order, into chunks with null text."""
    doc_id, variant, start, length = (spans[name].to_numpy() for name in _SPAN_COLUMNS)
    end = start + length
    is_new_span = run_starts(doc_id) | run_starts(variant) | (start > np.roll(end, 1))
    columns = {
        "doc_id": doc_id[is_new_span],
        "variant": variant[is_new_span],
        "start": start[is_new_span],
        "length": end[np.roll(is_new_span, -1)] - start[is_new_span],
        "anchor": mix64(doc_id[is_new_span].view(np.uint64)),
        "text": pa.nulls(is_new_span.sum(), pa.binary()),
    }
    return pa.table(columns, _CHUNK_SCHEMA)


def _search_bucket(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """Yield the spans of all windows in a bucket that also occur earlier in the corpus."""
    decompressor = zstandard.ZstdDecompressor()
    buffered, pending_bytes = [], 0
    for batch in batches:
        for payload in batch["parcel"]:
            message = pa.py_buffer(decompressor.decompress(payload.as_buffer()))
            buffered.append(pa.ipc.read_record_batch(message, _CHUNK_SCHEMA))
            pending_bytes += message.size
            # Every batch can send its own copy of a common passage, so deduplicate to limit memory.
            if pending_bytes > 8 * _BUCKET_BYTES:
                chunks, known_duplicates = _split_by_text_presence(buffered)
                chunks, duplicates = _deduplicate_chunks(chunks)
                yield from (known_duplicates, duplicates)
                buffered, pending_bytes = chunks.to_batches(), 0
    chunks, known_duplicates = _split_by_text_presence(buffered)
    chunks, duplicates = _deduplicate_chunks(_filter_shared_anchors(chunks))
    yield from (
        known_duplicates,
        duplicates,
        _find_earlier_matches(_filter_shared_anchors(chunks), width),
    )


def _split_by_text_presence(batches: list[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    table = pa.Table.from_batches(batches, _CHUNK_SCHEMA).combine_chunks()
    return table.filter(table["text"].is_valid()), table.filter(table["text"].is_null())


def _filter_shared_anchors(table: pa.Table) -> pa.Table:
    """Keep the chunks that share an anchor with another, as only those can contain a repeat."""
    anchors = table["anchor"].to_numpy()
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    return table.filter(counts[inverse] > 1)


def _find_earlier_matches(table: pa.Table, width: int) -> pa.Table:
    """Return the spans whose longest previous factor is at least ``width``, given sorted chunks."""
    texts = Texts.of(table["text"])
    starts = _window_starts(texts, width)
    # Matching suffixes must agree on these bytes, so hash-partition on them and sort separately.
    partition_ids = np.zeros(len(starts), np.uint16)
    for offset in range(0, width, width // 4):
        partition_ids = partition_ids * 31 + texts.data[offset:][starts]
    num_partitions = len(starts) // _WINDOWS_AT_ONCE + 1
    partition_ids %= num_partitions
    is_repeated = np.zeros(len(starts), bool)
    for partition in range(num_partitions):
        window_idx = np.flatnonzero(partition_ids == partition)
        if len(window_idx):
            is_repeated[window_idx] = (
                longest_previous_factors(texts.data, starts[window_idx], width) >= width
            )
    return _merge_overlapping_spans(
        pa.table(_window_spans(table, texts, starts[is_repeated], width))
    )


def _remove_spans(batches: Iterator[pa.StructArray]) -> Iterator[dict]:
    for docs in by_text_size(
        map(pa.RecordBatch.from_struct_array, batches), _BUCKET_BYTES
    ):
        texts = Texts.of(docs["text"])
        spans = docs["removed"].flatten()
        span_counts = pc.list_value_length(docs["removed"]).fill_null(0).to_numpy()
        # Offset each text by its index so that spans of adjacent texts are not merged.
        text_offsets = texts.bounds + np.arange(len(texts) + 1)
        starts = spans.field("start").to_numpy() + np.repeat(
            text_offsets[:-1], span_counts
        )
        starts, ends = merge_spans(starts, starts + spans.field("length").to_numpy())
        bounds = np.searchsorted(starts, text_offsets)
        text_idx = group_ids_from_bounds(bounds)
        kept_segments = _slice_bytes(
            texts.data,
            np.append(0, ends - text_idx),
            np.append(starts - text_idx, len(texts.data)),
        )
        kept_bounds = texts.bounds - prefix_sums(ends - starts)[bounds]
        removed = {
            "start": starts - text_offsets[text_idx],
            "end": ends - text_offsets[text_idx],
        }
        yield {
            "removed": lists(removed, bounds),
            "kept": Texts(
                np.frombuffer(b"".join(kept_segments), np.uint8), kept_bounds
            ).to_arrow(),
        }


def run_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return per-document stats and a kept-text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = octet_length(text_bytes()).cast("long")
    return remove_repeated_passages(docs.withColumn("n_bytes", size)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
