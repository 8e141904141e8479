"""Content-defined chunking that co-locates identical byte windows without shuffling each one.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. It depends
only on the window's bytes, so identical windows have identical anchors. Consecutive windows usually
share an anchor, and each such run forms a chunk whose bytes are shuffled once. The anchor is at a
different offset in each window of a chunk, so a chunk contains no duplicate windows.
"""

from typing import NamedTuple

import numpy as np

from skysift.llm.arrays import GOLDEN_GAMMA, run_starts, mix64, sorted_distinct
from skysift.llm.texts import Texts

MIN_WIDTH = 8
# 24-byte anchors rarely match by chance but still produce long chunks.
_MAX_ANCHOR_WORDS = 3
# Windows hashed per scan block, sized so that the hashes fit in the CPU cache.
_SCAN_BLOCK_SIZE = 2**15


class AnchoredChunks(NamedTuple):
    """Each chunk's text index, starting byte offset in the batch, window count and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def split_into_chunks(texts: Texts, width: int) -> AnchoredChunks:
    """Split texts into ordered chunks that cover every window exactly once."""
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(texts.data) - width + 1, _SCAN_BLOCK_SIZE):
        # Scan blocks overlap by one window so chunking is independent of a text's batch position.
        positions, min_hashes = _anchor_changes(
            texts.data[offset : offset + _SCAN_BLOCK_SIZE + width], width
        )
        changes.append(positions[offset > 0 :] + offset)
        anchors.append(min_hashes[offset > 0 :])
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)

    stops = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    split_points = sorted_distinct(np.concatenate([changes, texts.bounds, stops]))
    text_ids = np.searchsorted(texts.bounds, split_points[:-1], "right") - 1
    is_valid = split_points[:-1] < stops[text_ids]
    starts = split_points[:-1][is_valid]
    anchor_keys = mix64(anchors[np.searchsorted(changes, starts, "right") - 1])
    return AnchoredChunks(
        text_ids[is_valid], starts, np.diff(split_points)[is_valid], anchor_keys
    )


def _anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and their anchor hashes."""
    anchor_bytes = 8 * min(_MAX_ANCHOR_WORDS, max(1, width // 32))
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_GAMMA
    words ^= words >> 32
    hashes = words[: len(data) - anchor_bytes + 1]
    for offset in range(8, anchor_bytes, 8):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + len(hashes)]
    min_hashes = hashes
    span = 1
    hashes_per_window = width - anchor_bytes + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    is_new_anchor = run_starts(min_hashes)
    is_new_anchor[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    positions = np.flatnonzero(is_new_anchor)
    return positions, min_hashes[positions]
