"""Test suffix sorting against Python's built-in sort."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from phaselens.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    sort_suffixes_by_prefix,
    sort_suffixes_in_buckets,
)

# A small set of blocks produces long common prefixes, and zero bytes mimic the end-of-text padding.
BLOCKS = st.sampled_from(
    [b"\x00", b"\x00" * 70, b"a", b"ab" * 50, b"a" * 131, b"\xff", bytes(range(90))]
)
TEXTS = st.lists(BLOCKS, min_size=1, max_size=12).map(b"".join)


def test_difference_cover_generates_all_residues():
    assert set(
        np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER).ravel() % PERIOD
    ) == set(range(PERIOD))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3), st.integers(20, 500))
def test_concatenated_buckets_equal_suffix_array(text, step, bucket_size):
    starts = np.arange(0, len(text), step)
    suffix_array = np.concatenate(
        list(sort_suffixes_in_buckets(text, starts, bucket_size))
    )
    assert list(suffix_array) == sorted(starts, key=lambda start: text[start:])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 80))
def test_sorts_suffixes_by_fixed_length_prefix(text, prefix_length):
    sorted_starts = sort_suffixes_by_prefix(text, np.arange(len(text)), prefix_length)
    prefixes = [
        text[start : start + prefix_length].ljust(prefix_length, b"\x00")
        for start in sorted_starts
    ]
    assert prefixes == sorted(prefixes) and sorted(sorted_starts) == list(
        range(len(text))
    )


def test_bucket_size_is_bounded():
    text = np.random.default_rng(0).bytes(5000) * 2
    assert (
        max(map(len, sort_suffixes_in_buckets(text, np.arange(len(text)), 100))) <= 101
    )
