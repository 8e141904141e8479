"""Text batches stored as one byte array, so tasks avoid Python loops over characters or words."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skysift.llm.arrays import prefix_sums, sorted_distinct

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def among(self, alphabet: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``alphabet``."""
        lookup_table = bytes(byte in alphabet for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def continuations(self) -> np.ndarray:
        """Return a boolean mask of the UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def code_points(self) -> np.ndarray:
        """Return the length of each text in Unicode code points."""
        byte_lengths = np.diff(self.bounds)
        text_ids = (
            np.searchsorted(self.bounds, np.flatnonzero(self.continuations()), "right")
            - 1
        )
        return byte_lengths - np.bincount(text_ids, minlength=len(byte_lengths))

    def words(self, separators: bytes = WHITESPACE) -> "Words":
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        in_word = ~self.among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_texts = Texts(self.data[in_word], prefix_sums(ends - starts))
        return Words(word_texts, starts, ends, np.searchsorted(starts, self.bounds))

    def cut(self, positions: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split at ``positions``; return the non-empty parts and each text's offsets into them."""
        split_points = sorted_distinct(np.concatenate([self.bounds, positions]))
        return Texts(self.data, split_points), np.searchsorted(
            split_points, self.bounds
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct texts in order of first appearance and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Words:
    """A batch's words, their byte spans in the batch, and each text's offsets into the words."""

    spellings: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, at most ``limit`` plus one item."""
    offsets = prefix_sums(sizes)
    targets = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    split_points = sorted_distinct(
        np.append(np.searchsorted(offsets, targets), len(sizes))
    )
    return (slice(start, end) for start, end in pairwise(split_points.tolist()))


def by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into sub-batches balanced by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in balanced_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each group of numbers into a binary value, which Spark moves far faster than an array."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return Texts(data, bounds * values.itemsize).to_arrow().cast(pa.binary())


def lists(values: np.ndarray | dict[str, np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Build one Arrow list per group, from an array of numbers or a dict of struct fields."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
