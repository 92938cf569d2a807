"""Order statistics and counts of ranges against sorting each range."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.functions.ranges import RangeIndex


@pytest.mark.parametrize("largest", [0, 1, 6, 1000])
def test_equals_sorting_each_range(largest):
    chance = np.random.default_rng(largest)
    values = chance.integers(0, largest + 1, 200)
    starts = chance.integers(0, 200, 500)
    stops = np.minimum(starts + chance.integers(1, 90, 500), 200)
    ranks, bounds = chance.integers(0, 90, 500) % (stops - starts), chance.integers(0, largest + 3, 500)
    index = RangeIndex(values)
    assert index.smallest(starts, stops, ranks).tolist() == [
        sorted(values[a:b])[k] for a, b, k in zip(starts, stops, ranks)]
    assert index.below(starts, stops, bounds).tolist() == [
        int((values[a:b] < x).sum()) for a, b, x in zip(starts, stops, bounds)]
    assert index.below(starts, starts, bounds).tolist() == [0] * 500


def test_no_values():
    nothing = np.zeros(1, np.int64)
    assert RangeIndex(np.zeros(0)).below(nothing, nothing, nothing + 1).tolist() == [0]
