"""Lists of different lengths kept end to end in one numpy array, and a store of them by key."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from feedline.sources.executor import ship_by_value

ship_by_value(__name__)


def take(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start[i]:start[i] + length[i]]`` over all i."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(start - (ends - length), length)]


class Store:
    """Remembers a list of numbers for each 64-bit key; starts over when it is full."""

    def __init__(self, most: int, dtype: type = np.uint16):
        self.most, self.dtype = most, dtype
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.values = np.zeros(0, self.dtype)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        if not len(self.keys):
            return at, np.zeros(len(keys), dtype=bool)
        return at, self.keys[np.minimum(at, len(self.keys) - 1)] == keys

    def lookup(self, keys: np.ndarray, make: Callable) -> tuple[np.ndarray, np.ndarray]:
        """All keys' lists, end to end, and their lengths.

        ``make(first)`` gets the position in ``keys`` of each key not seen before and
        returns (values end to end, lengths).
        """
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.most:
            self.clear()
        at, there = self.find(distinct)
        new = np.flatnonzero(~there)
        if len(new):
            values, length = make(first[new])
            start = len(self.values) + np.cumsum(length) - length
            self.values = np.concatenate([self.values, np.asarray(values, dtype=self.dtype)])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.start = np.insert(self.start, at[new], start)
            self.length = np.insert(self.length, at[new], length)
            at = np.searchsorted(self.keys, distinct)
        at = at[back]
        return take(self.values, self.start[at], self.length[at]), self.length[at]
