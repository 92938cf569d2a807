"""Order statistics and counts of many ranges of one array, all answered together.

A wavelet matrix sorts the values bit by bit, from the highest down, and
remembers how many zeros precede each place. A query follows its range through
these levels, so any number of queries takes one pass of array operations per
bit, however long their ranges are.
"""

from __future__ import annotations

import numpy as np


class RangeIndex:
    """An index of whole numbers from 0 on."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.int64)
        self.levels: list[tuple[int, np.ndarray]] = []  # bit, number of zeros before each place
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def smallest(self, starts: np.ndarray, stops: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The value with the given rank, counted from 0, in each range; meaningless for ranks outside it."""
        found = np.zeros(len(starts), np.int64)
        for bit, zeros in self.levels:
            low, high = zeros[starts], zeros[stops]
            up = ranks >= high - low
            found += up.astype(np.int64) << bit
            ranks = np.where(up, ranks - (high - low), ranks)
            starts = np.where(up, zeros[-1] + starts - low, low)
            stops = np.where(up, zeros[-1] + stops - high, high)
        return found

    def below(self, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than its bound."""
        highest = self.levels[0][0] + 1 if self.levels else 0
        every = bounds >= 1 << highest
        found = np.where(every, stops - starts, 0)
        for bit, zeros in self.levels:
            low, high = zeros[starts], zeros[stops]
            up = (bounds >> bit & 1).astype(bool)
            found += np.where(up & ~every, high - low, 0)
            starts = np.where(up, zeros[-1] + starts - low, low)
            stops = np.where(up, zeros[-1] + stops - high, high)
        return found
