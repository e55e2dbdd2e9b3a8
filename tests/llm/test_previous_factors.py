"""Longest previous factors against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.llm.suffixes import dense_ranks, previous_factors, smaller_positions


@pytest.mark.parametrize("window", [3, 8, 10, 16, 40])
@pytest.mark.parametrize("letters", [b"a", b"ab", b"\0a", bytes(range(256))])
def test_factor_lengths_equal_those_of_a_plain_search(window, letters):
    rng = random.Random(window)
    shared = bytes(rng.choices(letters, k=2 * window))
    pieces = []
    for _ in range(12):
        start = rng.randint(0, window)
        pieces.append(shared[start : start + rng.randint(0, window)] + bytes(rng.choices(letters, k=window + rng.randint(0, 9))))
    windows = [p[k : k + window] for p in pieces for k in range(len(p) - window + 1)]
    common = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), window)
    want = [max((common(w, earlier) for earlier in windows[:i]), default=0) for i, w in enumerate(windows)]
    for least in (1, window // 2, window):
        got = previous_factors(pieces, np.array([len(p) - window + 1 for p in pieces]), window, least)
        assert got.tolist() == [n if n >= least else 0 for n in want]


def test_ranks_of_values_with_and_without_room_for_their_places():
    values = np.random.default_rng(1).integers(0, 500, 2000, dtype=np.uint64)
    assert dense_ranks(values, 9).tolist() == dense_ranks(values, 64).tolist() == np.unique(values, return_inverse=True)[1].tolist()


def test_smaller_positions():
    before, after = smaller_positions([3, 1, 4, 0, 2])
    assert before.tolist() == [-1, -1, 0, -1, 1] and after.tolist() == [-1, 0, -1, 1, 0]
