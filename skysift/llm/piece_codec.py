"""SentencePiece codec that tracks each piece's byte offsets in the source text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from skysift.llm.arrays import (
    group_ids_from_bounds,
    concat_ranges,
    prefix_sums,
    sorted_distinct,
)
from skysift.llm.piece_normalizer import SPACE_MARK, Normalizer, find_space_marks
from skysift.llm.texts import Texts

# Protobuf field numbers for the model file and its trainer and normaliser specs.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_BPE = 2
# Normaliser spec with an empty map and all three flags off. Append it to override a model's spec.
_NO_NORMALIZATION = bytes.fromhex("1a08 1200 1800 2000 2800")


class Pieces(NamedTuple):
    """An encoded batch: piece ids, byte spans relative to each text, and per-text bounds."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class PieceCodec:
    """Normalises text, segments it with SentencePiece and maps pieces back to source offsets."""

    def __init__(self, model: bytes):
        trainer_spec = _parse_message(model, _TRAINER_SPEC)
        normalizer_spec = _parse_message(model, _NORMALIZER_SPEC)
        if trainer_spec.get(_WHITESPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_WHITESPACE, 1
        ):
            raise ValueError("the model must mark spaces at the start of pieces")
        if _USER_SYMBOLS in trainer_spec and normalizer_spec.get(_CHARACTER_MAP):
            raise ValueError(
                "user-defined symbols are not supported together with a character map"
            )
        self.normalizer = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_DUMMY_PREFIX, 1)),
            bool(normalizer_spec.get(_REMOVE_WHITESPACE, 1)),
        )
        self._library = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        ids = list(range(self._library.vocab_size()))
        pieces = self._library.id_to_piece(ids)
        self._sizes = np.where(
            self._library.is_byte(ids), 1, [len(p.encode()) for p in pieces]
        )
        # If no piece crosses a word boundary, words can be segmented independently.
        space_mark = SPACE_MARK.decode()
        has_cross_word_pieces = any(
            map(re.compile(f"[^{space_mark}]{space_mark}").search, pieces)
        )
        self._by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and space_mark in pieces
            and not has_cross_word_pieces
        )

    def encode(self, strings: pa.Array) -> Pieces:
        """Encode each text into pieces, without BOS and EOS ids."""
        source = Texts.of(strings)
        normalized, origins, _, text_ends = self.normalizer.normalize(source)
        ids, sizes, bounds = self._segment_all(normalized)
        text_ids = group_ids_from_bounds(bounds)
        starts = origins[prefix_sums(sizes)[:-1]]
        ends = np.roll(starts, -1)
        has_pieces = np.diff(bounds) > 0
        ends[bounds[1:][has_pieces] - 1] = text_ends[has_pieces]
        text_offsets = source.bounds.astype(np.int32)[text_ids]
        return Pieces(ids, starts - text_offsets, ends - text_offsets, bounds)

    def enclose(self, pieces: Pieces, lengths: np.ndarray) -> Pieces:
        """Add BOS and EOS ids, with empty spans at the start and end of each text."""
        special_ids = [self._library.bos_id(), self._library.eos_id()]
        if min(special_ids) < 0:
            raise ValueError("the model has no begin or end id")
        insert_positions = np.repeat(pieces.bounds, 2)[1:-1]
        offsets = np.column_stack([np.zeros_like(lengths), lengths]).ravel()
        return Pieces(
            np.insert(pieces.ids, insert_positions, np.tile(special_ids, len(lengths))),
            np.insert(pieces.starts, insert_positions, offsets),
            np.insert(pieces.ends, insert_positions, offsets),
            pieces.bounds + 2 * np.arange(len(pieces.bounds)),
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each id sequence delimited by ``bounds`` into text."""
        sequences = np.split(ids, bounds[1:-1])
        return [
            self._library.decode(sequence) if len(sequence) else ""
            for sequence in sequences
        ]

    def _segment_all(
        self, normalized: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return piece ids, their normalised byte lengths and the per-text piece bounds."""
        mark_offsets = (
            find_space_marks(normalized) if self._by_word else np.zeros(0, np.int64)
        )
        chunks, chunk_bounds = normalized.cut(
            mark_offsets[np.diff(mark_offsets, prepend=-4) > len(SPACE_MARK)]
        )
        distinct_chunks, codes = chunks.distinct()
        chunk_bytes = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            self._segmenter.encode(chunk_bytes, num_threads=1), pa.list_(pa.int32())
        )
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()
        sizes = self._sizes[ids]
        # An unknown piece takes the byte length of the text it replaces.
        for chunk_id in sorted_distinct(
            group_ids_from_bounds(bounds)[ids == self._segmenter.unk_id()]
        ):
            pieces = self._segmenter.encode(
                chunk_bytes[chunk_id].decode(), out_type=str
            )
            sizes[bounds[chunk_id] : bounds[chunk_id + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        counts = np.diff(bounds)[codes]
        piece_indices = concat_ranges(bounds[codes], counts)
        return (
            ids[piece_indices],
            sizes[piece_indices],
            prefix_sums(counts)[chunk_bounds],
        )


def _parse_message(model: bytes, field_number: int) -> dict[int, int | bytes]:
    """Parse a nested protobuf message from the model, keeping the last value of each field."""
    return dict(
        _iter_fields(
            b"".join(
                value for field, value in _iter_fields(model) if field == field_number
            )
        )
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
