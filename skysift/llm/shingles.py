"""Shingle sets sorted by global document frequency, rarest first.

Document frequencies are computed without exploding to one row per shingle. Documents are
hash-partitioned into blocks. Each block sends its packed, pre-aggregated shingle counts to hash
buckets and receives a one-byte frequency level per distinct shingle. A shingle that appears in
every document therefore shuffles only one entry per block.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skysift.llm.arrays import (
    GOLDEN_GAMMA,
    group_ids_from_bounds,
    concat_ranges,
    prefix_sums,
    mix64,
    sorted_distinct,
)
from skysift.llm.columns import estimate_num_blocks, text_bytes
from skysift.llm.texts import Texts, packed

# A token packs a shingle's frequency level into the high bits and its hash into the low bits.
HASH_BITS = 58
_LEVELS_PER_DOUBLING = 2
_BLOCK_BYTES = 4 * 2**20


class ShingleSets(NamedTuple):
    """A batch's sorted distinct shingle hashes, with each text's set stored as indices into them."""

    hashes: np.ndarray
    members: np.ndarray
    bounds: np.ndarray


def frequency_level(doc_freq: np.ndarray | int) -> np.ndarray:
    """Quantize a document frequency on a log scale. Only a frequency of 1 maps to level 0."""
    level = np.round(_LEVELS_PER_DOUBLING * np.log2(doc_freq))
    return np.minimum(level, 2 ** (64 - HASH_BITS) - 1).astype(np.uint8)


def shingle_hashes(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offsets into them.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, and a text
    without words yields none.
    """
    words = Texts.of(strings).words()
    vocabulary, codes = words.spellings.distinct()
    lowered = map(bytes.lower, vocabulary.to_numpy(zero_copy_only=False))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.bounds)
    text_offsets = prefix_sums(word_counts + width)
    padded = np.zeros(text_offsets[-1] + width, np.uint64)
    padded[concat_ranges(text_offsets[:-1], word_counts)] = word_hashes[codes]
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset - width]
    num_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(text_offsets[:-1], num_shingles)]), prefix_sums(
        num_shingles
    )


def shingle_sets(strings: pa.Array, width: int) -> ShingleSets:
    """Return the distinct shingles of each text."""
    hashes, bounds = shingle_hashes(strings, width)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    pairs = sorted_distinct(group_ids_from_bounds(bounds) << 32 | inverse)
    bounds = np.searchsorted(pairs, np.arange(len(bounds)) << 32)
    return ShingleSets(hashes, pairs & 0xFFFFFFFF, bounds)


def ranked_sets(
    docs: DataFrame, width: int, min_overlap: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set's ``digest`` and ``tokens`` for each row.

    ``tokens`` holds the shingles shared with other documents as sorted, packed 64-bit integers.
    Both ``tokens`` and ``digest`` are null if fewer than ``min_overlap(n_shingles)`` are shared.
    """
    num_blocks = estimate_num_blocks(docs, _BLOCK_BYTES)
    num_buckets = num_blocks // 2 + 1

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"], width)
        bucket_ids = ((sets.hashes >> 32) * num_buckets >> 32).astype(np.int64)
        distinct_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        bounds = prefix_sums(bucket_sizes)
        # 32 bits suffice: a collision only overestimates a frequency, which cannot drop a match.
        partial_counts = {
            "bucket": distinct_buckets,
            "block": np.full(len(distinct_buckets), block["block"][0].as_py()),
            "shingles": packed(sets.hashes.astype(np.uint32), bounds),
            "counts": packed(np.bincount(sets.members).astype(np.uint32), bounds),
        }
        return pa.table(partial_counts)

    def compute_frequency_levels(bucket: pa.Table) -> pa.Table:
        shingles = Texts.of(bucket["shingles"])
        counts = Texts.of(bucket["counts"])
        _, inverse = np.unique(shingles.data.view(np.uint32), return_inverse=True)
        levels = frequency_level(np.bincount(inverse, counts.data.view(np.uint32)))
        packed_levels = packed(levels[inverse], shingles.bounds // 4)
        return bucket.select(["bucket", "block"]).append_column("levels", packed_levels)

    def rank_shingles(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"], width)
        levels = Texts.of(block_levels.sort_by("bucket")["levels"]).data
        tokens = levels.astype(np.uint64) << HASH_BITS | sets.hashes >> (64 - HASH_BITS)
        set_sizes = np.diff(sets.bounds)
        num_shared = np.diff(prefix_sums(levels[sets.members] > 0)[sets.bounds])
        digests = [None] * len(set_sizes)
        ranked = [None] * len(set_sizes)
        for i in np.flatnonzero(
            (set_sizes > 0) & (num_shared >= min_overlap(set_sizes))
        ):
            doc_tokens = np.sort(
                tokens[sets.members[sets.bounds[i] : sets.bounds[i + 1]]]
            )
            digests[i], ranked[i] = (
                xxhash.xxh3_128_digest(doc_tokens),
                doc_tokens[-num_shared[i] :].tobytes(),
            )
        columns = {
            "doc_id": block["doc_id"],
            "n_shingles": set_sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(ranked, pa.binary()),
        }
        return pa.table(columns)

    # Repartition once so that both downstream consumers reuse the same shuffle.
    partitioned_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("block"),
        col("doc_id").cast("long"),
        text_bytes().alias("text"),
    ).repartition("block")
    frequency_levels = (
        partitioned_docs.groupBy("block")
        .applyInArrow(
            count_shingles, "bucket long, block long, shingles binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            compute_frequency_levels, "bucket long, block long, levels binary"
        )
    )
    return (
        partitioned_docs.groupBy("block")
        .cogroup(frequency_levels.groupBy("block"))
        .applyInArrow(
            rank_shingles, "doc_id long, n_shingles long, digest binary, tokens binary"
        )
    )
