"""Property-based tests that check the array algorithms against their definitions."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skysift.llm.arrays import merge_spans
from skysift.llm.stretches import split_into_chunks
from skysift.llm.suffix_arrays import (
    lcp_array,
    longest_previous_factors,
    previous_smaller,
    suffix_array,
)
from skysift.llm.texts import Texts, balanced_slices
from tests.llm.corpus import binary

many_examples = settings(max_examples=200)


@many_examples
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order = suffix_array(np.array(symbols, np.int64))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    suffixes = [symbols[start:] for start in order]
    expected = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert lcp_array(np.array(symbols, np.int64), order).tolist() == expected


@many_examples
@given(st.lists(st.integers(0, 30), max_size=70))
def test_previous_smaller_returns_index_of_nearest_smaller_value(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@many_examples
@given(st.text("a\0é", min_size=6, max_size=50).map(str.encode))
def test_longest_previous_factors_match_brute_force(data):
    windows = [data[start : start + 6] for start in range(len(data) - 5)]
    expected = [
        max(
            (len(commonprefix([window, previous])) for previous in windows[:i]),
            default=0,
        )
        for i, window in enumerate(windows)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), 6
    )
    assert actual.tolist() == expected


@many_examples
@given(st.lists(st.text("ab", max_size=60), max_size=5))
def test_duplicate_windows_have_same_anchor_and_different_chunks(texts):
    batch = Texts.of(binary(texts))
    anchors = {}
    all_windows = []
    for _, start, count, anchor in zip(*split_into_chunks(batch, 12)):
        windows = [
            batch.data[i : i + 12].tobytes() for i in range(start, start + count)
        ]
        assert len(set(windows)) == count
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        all_windows += windows
    assert all_windows == [
        text[i : i + 12].encode() for text in texts for i in range(len(text) - 11)
    ]


@many_examples
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6)), max_size=12))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = {i for start, length in spans for i in range(start, start + length)}
    assert [
        i for span in zip(merged_starts, merged_ends) for i in range(*span)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@many_examples
@given(st.lists(st.integers(0, 30), max_size=30))
def test_balanced_slices_cover_input_and_exceed_limit_by_at_most_one_item(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in balanced_slices(np.array(sizes, np.int64), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) <= 20 for batch in batches)
