"""Two-stage suffix sorting against plain sorting."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recall_lake.llm import suffix_sort

TEXTS = st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=60).map(bytes)


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(0, 2**60))
def test_order_of_suffixes(text, chosen):
    wanted = np.array([chosen >> k & 1 for k in range(len(text))], bool)
    wanted[0] = True
    found = suffix_sort.sorted_suffixes(text, wanted, 80).tolist()
    ended = text + b"\x00\xff"
    assert found == sorted(np.flatnonzero(wanted).tolist(), key=lambda start: ended[start:])


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS.filter(lambda text: len(text) >= 5), min_size=1, max_size=5, unique=True))
def test_repeated_windows(pieces):
    windows = [(k, at, piece[at : at + 5]) for k, piece in enumerate(pieces) for at in range(len(piece) - 4)]
    strings = [window[2] for window in windows]
    expected = {(k, at) for k, at, string in windows if strings.count(string) > 1}
    runs = suffix_sort.repeated_windows(pieces, 5)
    found = [(k, at + i) for k, at, count in runs for i in range(count)]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("depth", [3, 8, 13])
def test_common_prefixes(depth):
    text = b"abcabcabcabcabcabd"
    order = np.array([0, 3, 6, 1, 4])
    assert suffix_sort.common_prefixes(text, order, depth).tolist() == [min(depth, 14), min(depth, 11), 0, min(depth, 13)]


@settings(deadline=None, max_examples=200)
@given(TEXTS.map(lambda text: text * 3), st.integers(1, 4))
def test_order_when_few_strings_are_sorted_at_a_time(text, strings):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "SORTED_STRINGS", strings)
        found = suffix_sort.sorted_suffixes(text, np.ones(len(text), bool), 240).tolist()
    ended = text + b"\x00\xff" + bytes(240)
    assert found == sorted(range(len(text)), key=lambda start: ended[start:])


def test_sorting_takes_memory_for_few_strings():
    text = np.random.default_rng(3).integers(97, 123, 1_000_000, np.uint8).tobytes()
    tracemalloc.start()
    ordered = suffix_sort.sorted_suffixes(text, np.ones(len(text), bool), 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ordered) == len(text) and peak < 60 * len(text)
