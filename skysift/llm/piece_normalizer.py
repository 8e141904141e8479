"""SentencePiece text normalisation that tracks the source offset of each output byte.

A model stores its rules as a precompiled character map: a double-array trie over source bytes whose
leaves point into a list of replacements. The longest matching rule applies at each position, and
unmatched characters are unchanged. Trie traversal is vectorised over all positions in a batch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skysift.llm.arrays import group_ids_from_bounds, concat_ranges, prefix_sums
from skysift.llm.texts import Texts

# The character that represents a space in pieces.
SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class Aligned(NamedTuple):
    """Texts with, for each byte, the source batch offset of the match that produced it."""

    texts: Texts
    origins: np.ndarray
    # Start and end offsets of each source text, excluding trimmed whitespace.
    begins: np.ndarray
    ends: np.ndarray

    def keep(self, mask: np.ndarray) -> "Aligned":
        texts = Texts(self.texts.data[mask], prefix_sums(mask)[self.texts.bounds])
        return self._replace(texts=texts, origins=self.origins[mask])


def find_space_marks(texts: Texts) -> np.ndarray:
    """Return the byte offset of every space mark."""
    positions = np.flatnonzero(texts.data == SPACE_MARK[0])
    for offset, byte in enumerate(SPACE_MARK[1:], 1):
        positions = positions[texts.data[positions + offset] == byte]
    return positions


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map, which may be empty, and its whitespace settings."""

    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def normalize(self, texts: Texts) -> Aligned:
        """Normalise texts for segmentation, replacing spaces with space marks."""
        aligned = self._apply_rules(texts)
        needs_prefix = np.diff(texts.bounds) > 0
        if self.remove_extra_whitespaces:
            aligned = _trim_trailing_spaces(_collapse_spaces(aligned))
            needs_prefix = np.diff(aligned.texts.bounds) > 0
        if self.add_dummy_prefix:
            aligned = _prefix_space(aligned, needs_prefix)
        return _mark_spaces(aligned)

    def _apply_rules(self, texts: Texts) -> Aligned:
        if not self.character_map:
            origins = np.arange(len(texts.data), dtype=np.int32)
            origins = np.maximum.accumulate(origins * ~texts.continuations())
            text_starts = self._begins(texts, origins, texts.data == _SPACE)
            return Aligned(texts, origins, text_starts, texts.bounds[1:])
        trie_bytes = int.from_bytes(self.character_map[:4], "little")
        trie = np.frombuffer(self.character_map, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        replacements = np.frombuffer(
            self.character_map, np.uint8, offset=4 + trie_bytes
        )

        starts = np.flatnonzero(~texts.continuations())
        char_sizes = np.diff(starts, append=len(texts.data))
        match_lengths, replacement_offsets = _match_longest_rules(trie, texts, starts)
        unconsumed = _unconsumed_mask(
            starts, match_lengths, np.flatnonzero(match_lengths > char_sizes)
        )
        terminators = np.flatnonzero(replacements == 0)
        replacement_lengths = (
            terminators[np.searchsorted(terminators, replacement_offsets)]
            - replacement_offsets
        )
        lengths = (
            np.where(match_lengths > 0, replacement_lengths, char_sizes) * unconsumed
        )
        buffer_offsets = np.where(
            match_lengths > 0, len(texts.data) + replacement_offsets, starts
        )
        buffer = np.concatenate([texts.data, replacements])
        bounds = prefix_sums(lengths)[np.searchsorted(starts, texts.bounds)]
        text_starts = self._begins(
            texts,
            starts,
            ~unconsumed | (lengths == 1) & (buffer[buffer_offsets] == _SPACE),
        )
        mapped = Texts(buffer[concat_ranges(buffer_offsets, lengths)], bounds)
        return Aligned(
            mapped, np.repeat(starts, lengths), text_starts, texts.bounds[1:]
        )

    def _begins(
        self, texts: Texts, positions: np.ndarray, is_space: np.ndarray
    ) -> np.ndarray:
        if not self.remove_extra_whitespaces:
            return texts.bounds[:-1]
        non_space_positions = np.append(positions[~is_space], len(texts.data))
        return non_space_positions[
            np.searchsorted(non_space_positions, texts.bounds[:-1])
        ]


def _match_longest_rules(
    trie: np.ndarray, texts: Texts, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest match length at each start (0 if none) and its replacement offset."""
    # Unpack the bit fields of each double-array trie unit.
    label = trie & 0x800000FF
    has_leaf = trie >> 8 & 1 == 1
    value = trie & 0x7FFFFFFF
    offset = trie >> 10 << ((trie & 0x200) >> 6)

    remaining_bytes = (
        texts.bounds[np.searchsorted(texts.bounds, starts, "right")] - starts
    )
    lengths = np.zeros_like(starts)
    values = np.zeros_like(starts)
    active = np.arange(len(starts))
    node = np.full(len(starts), offset[0])
    depth = 0
    while len(active):
        byte = texts.data[starts[active] + depth]
        is_match = label[node ^ byte] == byte
        active = active[is_match]
        child = (node ^ byte)[is_match]
        depth = depth + 1
        node = child ^ offset[child]
        is_terminal = has_leaf[child]
        lengths[active[is_terminal]], values[active[is_terminal]] = (
            depth,
            value[node[is_terminal]],
        )
        has_more = remaining_bytes[active] > depth
        active, node = active[has_more], node[has_more]
    return lengths, values


def _unconsumed_mask(
    starts: np.ndarray, match_lengths: np.ndarray, multichar_matches: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters not consumed by an earlier multi-character match."""
    unconsumed = np.ones(len(starts), bool)
    stops = np.searchsorted(
        starts, starts[multichar_matches] + match_lengths[multichar_matches]
    )
    for first, stop in zip(multichar_matches.tolist(), stops.tolist()):
        if unconsumed[first]:
            unconsumed[first + 1 : stop] = False
    return unconsumed


def _collapse_spaces(aligned: Aligned) -> Aligned:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = aligned.texts.data == _SPACE
    after_space = np.append(True, is_space)
    after_space[aligned.texts.bounds] = True
    return aligned.keep(~(is_space & after_space[:-1]))


def _trim_trailing_spaces(aligned: Aligned) -> Aligned:
    """Strip trailing spaces and space marks from each text."""
    texts = aligned.texts
    is_space = texts.data == _SPACE
    is_space[find_space_marks(texts)[:, None] + np.arange(len(SPACE_MARK))] = True
    non_space_ends = np.append(0, np.flatnonzero(~is_space) + 1)
    content_ends = non_space_ends[
        np.searchsorted(non_space_ends, texts.bounds[1:], "right") - 1
    ]
    stops = np.maximum(content_ends, texts.bounds[:-1])
    ends = np.where(
        stops < texts.bounds[1:], np.append(aligned.origins, 0)[stops], aligned.ends
    )
    return aligned._replace(ends=ends).keep(
        np.arange(len(is_space)) < stops[group_ids_from_bounds(texts.bounds)]
    )


def _prefix_space(aligned: Aligned, needs_prefix: np.ndarray) -> Aligned:
    texts = aligned.texts
    positions = texts.bounds[:-1][needs_prefix]
    prefixed = Texts(
        np.insert(texts.data, positions, _SPACE),
        texts.bounds + prefix_sums(needs_prefix),
    )
    origins = np.insert(aligned.origins, positions, aligned.begins[needs_prefix])
    return aligned._replace(texts=prefixed, origins=origins)


def _mark_spaces(aligned: Aligned) -> Aligned:
    texts = aligned.texts
    extra_bytes = len(SPACE_MARK) - 1
    is_space = texts.data == _SPACE
    data = np.frombuffer(texts.data.tobytes().replace(b" ", SPACE_MARK), np.uint8)
    bounds = texts.bounds + extra_bytes * prefix_sums(texts.count(is_space))
    origins = np.repeat(aligned.origins, 1 + extra_bytes * is_space)
    return aligned._replace(texts=Texts(data, bounds), origins=origins)
