"""Test the array and word helpers against reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barscreen.llm.arrays import merge_spans, mix64, window_hashes, sliding_min
from barscreen.llm.tasks import block_slices
from barscreen.llm.words import Words, shingle_sets
from tests.llm.brute_force import build_shingles, split_words

TEXTS_STRATEGY = st.lists(st.text("abAé \n\x0b\xa0\x1c", max_size=40), max_size=6)


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(mix64(np.array(values, int)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_min(np.array(values), width).tolist() == list(map(min, windows))


@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(-5, 30)), max_size=8))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, ends = merge_spans(*np.array(spans, int).reshape(-1, 2).T)
    covered = [position for span in zip(starts, ends) for position in range(*span)]
    assert covered == sorted({position for span in spans for position in range(*span)})
    assert (starts[1:] > ends[:-1]).all()


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_shingles_handle_sliced_arrow_arrays(texts):
    column = pa.array([b"not this", *(text.encode() for text in texts)])[1:]
    words = Words.of(column)
    reconstructed = words.spell(np.arange(len(words.ids)), words.bounds).to_pylist()
    assert reconstructed == [b" ".join(split_words(text)) for text in texts]

    offsets, hashes = shingle_sets(column, 3)
    expected_sets = [build_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))
    assert len(set(hashes)) == len(set().union(*expected_sets))


def test_oversized_text_gets_its_own_block():
    column = pa.array([b"aa", None, b"aa", b"a" * 9, b"", b"a"])
    assert list(block_slices(column, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
