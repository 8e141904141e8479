"""Prefix-filter signatures for set similarity joins, using token combinations in extended prefixes.

Any two similar sets share at least one signature. Tokens are sorted by ascending frequency and
divided into three classes. Rare tokens form signatures individually, frequent tokens in pairs, and
very frequent tokens in triples, which are far more selective. The frequent classes are partitioned
into hash buckets, and only tokens in the same bucket are combined.

If two sets share no combination from a bucket with ``n`` tokens of class ``k``, at least
``n - k + 1`` of those tokens are missing from the other set. The prefix is extended until the sum
of these bounds exceeds the number of mismatches the threshold allows (Wang et al., "Local
Similarity Search for Unstructured Text", 2016).

The bucket count grows with the size band of the smaller set in a pair, which keeps the signature
count proportional to the set size. The smallest bands have no buckets and use only single tokens.
"""

from dataclasses import dataclass

import numpy as np

from skysift.llm.arrays import concat_ranges, run_starts, mix64
from skysift.llm.shingles import HASH_BITS, frequency_level

# Document frequency thresholds for indexing tokens in pairs and in triples, respectively.
_CLASS_LEVELS = frequency_level(np.array([16, 256]))


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold in percent, with exact integer overlap and size bounds."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    def min_overlap(self, size):
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return (size * self.percent + 99) // 100

    def max_partner(self, size, overlap):
        """Return the largest candidate set size that meets the threshold with this overlap."""
        return overlap * (100 + self.percent) // self.percent - size


def compute_signatures(
    tokens: np.ndarray, size: int, threshold: JaccardThreshold
) -> dict[str, np.ndarray]:
    """Compute a set's signatures from its sorted tokens. Tokens unique to the set may be omitted.

    ``max_partner`` is the largest candidate set size for which a signature can be the first match.
    A signature is ``indexed`` if that candidate can be at least as large as this set. For any two
    similar sets, the smaller set indexes a signature that both share.
    """
    size_band = size.bit_length()
    min_overlap = threshold.min_overlap(size)
    band_results = []
    for band in range(min_overlap.bit_length(), size_band + 1):
        signature, overlap = _hash_combinations(tokens, band, min_overlap, threshold)
        max_partner = threshold.max_partner(size, overlap)
        band_results.append(
            (signature, max_partner, (max_partner >= size) & (band == size_band))
        )
    return dict(
        zip(
            ("signature", "max_partner", "indexed"),
            map(np.concatenate, zip(*band_results)),
        )
    )


def _hash_combinations(
    tokens: np.ndarray, band: int, min_overlap: int, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return each combination's hash and the maximum overlap if no earlier combination matched."""
    # Limit the bucket count so that the prefix can always be completed, even though the first
    # tokens in each bucket do not complete a combination.
    num_buckets = (
        2 ** (band - 1) * min(100 - threshold.percent, threshold.percent // 2) // 200
    )
    num_extra_tokens = np.searchsorted(_CLASS_LEVELS, tokens >> HASH_BITS, "right") * (
        num_buckets > 0
    )
    bucket_ids = num_extra_tokens * num_buckets + (tokens % max(num_buckets, 1)).astype(
        np.int64
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    positions = np.arange(len(tokens))
    bucket_start = np.maximum.accumulate(
        np.where(run_starts(bucket_ids[bucket_order]), positions, 0)
    )
    sorted_pos = np.empty_like(positions)
    sorted_pos[bucket_order] = positions

    combination_ends = np.flatnonzero(
        sorted_pos - bucket_start[sorted_pos] >= num_extra_tokens
    )
    prefix_ends = combination_ends[: len(tokens) - min_overlap + 1]
    end_rank, current_pos, hashes = (
        np.arange(len(prefix_ends)),
        sorted_pos[prefix_ends],
        mix64(tokens[prefix_ends] + band),
    )
    for depth in range(num_extra_tokens[prefix_ends].max()):
        needs_token = num_extra_tokens[prefix_ends[end_rank]] > depth
        num_choices = np.where(needs_token, current_pos - bucket_start[current_pos], 1)
        current_pos = concat_ranges(
            np.where(needs_token, bucket_start[current_pos], current_pos), num_choices
        )
        end_rank, hashes, needs_token = (
            np.repeat(array, num_choices) for array in (end_rank, hashes, needs_token)
        )
        hashes = np.where(
            needs_token, mix64(hashes + tokens[bucket_order[current_pos]]), hashes
        )
    return hashes.view(np.int64), len(tokens) - end_rank
