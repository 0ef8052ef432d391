"""Lookups inside a task: integer keys as arrays, and answers kept for distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Maps distinct non-negative integers to their positions, by open addressing."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        bits = max(4, int(4 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._rows = np.full(1 << bits, -1, np.int32)
        home, left, step = self._home(keys), np.arange(len(keys)), 0
        while len(left):
            slot = (home[left] + step) & self._mask
            free = self._rows[slot] < 0
            self._rows[slot[free]] = left[free]
            placed = self._rows[slot] == left
            self._keys[slot[placed]] = keys[left[placed]]
            left, step = left[~placed], step + 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1 where it is not in the index."""
        keys = keys.astype(np.uint64, copy=False)
        slot = self._home(keys)
        rows = self._rows[slot]
        left = np.flatnonzero((rows >= 0) & (self._keys[slot] != keys))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self._mask
            found = self._rows[slot]
            rows[left] = found
            wrong = (found >= 0) & (self._keys[slot] != keys[left])
            left, slot = left[wrong], slot[wrong]
        return rows


class Remembered:
    """Answers for distinct words; those unused for longest are forgotten and learned anew."""

    def __init__(self, learn: Callable[[list], list[bytes]], kept: int = 400_000):
        self._learn, self._kept = learn, kept
        self._recent: dict = {}
        self._older: dict = {}

    def prepare(self, words: set) -> dict:
        """Answers for these words at least."""
        new = words.difference(self._recent)
        if new and len(self._recent) + len(new) > self._kept:
            self._recent, self._older = {}, self._recent
            new = words
        if new:
            self._recent.update((w, self._older[w]) for w in new if w in self._older)
            new = list(new.difference(self._older))
            self._recent.update(zip(new, self._learn(new), strict=True))
        return self._recent
