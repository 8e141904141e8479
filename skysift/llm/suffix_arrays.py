"""Suffix arrays and derived arrays (LCP, LPF), built in memory for a single task's text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skysift.llm.arrays import run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    order, pending = np.arange(size), np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, depth = symbols, 1
    while len(pending):
        key_order = np.argsort(keys)
        suffixes = order[pending][key_order]
        order[pending] = suffixes
        is_run_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, pending, 0)) + 1
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each suffix and its predecessor in ``order``.

    Symbols must be non-negative. A reducible match continues the previous position's match and ends
    at the same index, so only irreducible matches are compared (Karkkainen et al., 2009).
    """
    size = len(symbols)
    padded = np.append(symbols, -1)
    predecessor = np.full(size, size)
    predecessor[order[1:]] = order[:-1]
    matches = symbols == padded[predecessor]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = matches[:-1] & (predecessor[1:] == predecessor[:-1] + 1)
    irreducible = np.flatnonzero(matches & ~is_reducible)
    match_ends = np.arange(size)
    match_ends[irreducible] += _common_prefixes(
        padded, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def _common_prefixes(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    pending, width = np.arange(len(left)), 2
    while len(pending):
        offsets = lengths[pending, None] + np.arange(width)
        left_symbols = padded.take(left[pending, None] + offsets, mode="clip")
        right_symbols = padded.take(right[pending, None] + offsets, mode="clip")
        match_lengths = _leading_matches(left_symbols, right_symbols)
        lengths[pending] += match_lengths
        pending = pending[match_lengths == width]
        width = 2 * width
    return lengths


def _leading_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, left.shape[1]
    )


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or -1 if none.

    The search is vectorized: all queries ascend a range-minimum tree until a left sibling holds a
    smaller value, then descend to that value.
    """
    min_tree = [values]
    while len(min_tree[-1]) > 1:
        min_tree.append(np.minimum(min_tree[-1][:-1:2], min_tree[-1][1::2]))
    nearest = np.full(len(values), -1)
    pending = np.arange(len(values))
    for height, level in enumerate(min_tree):
        node = pending >> height
        found = (node % 2 == 1) & (level[node - 1] < values[pending])
        resolved = pending[found]
        node = node[found] - 1
        pending = pending[~found]
        for child_level in reversed(min_tree[:height]):
            node = 2 * node + (child_level[2 * node + 1] < values[resolved])
        nearest[resolved] = node
    return nearest


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest prefix match, in bytes, with a suffix earlier in ``starts``.

    In suffix order, the best earlier match is the nearest entry on either side with a smaller
    position (Crochemore and Ilie, 2008). Lengths are capped at ``max_length``, and every suffix
    must have at least that many bytes.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    order = np.argsort(prefixes.view(f"V{max_length}").ravel())
    factors = np.zeros(len(starts), np.int64)
    for positions in (order, order[::-1]):
        nearest = previous_smaller(positions)
        later = positions[nearest >= 0]
        earlier = positions[nearest[nearest >= 0]]
        match_lengths = _leading_matches(prefixes[later], prefixes[earlier])
        factors[later] = np.maximum(factors[later], match_lengths)
    return factors
