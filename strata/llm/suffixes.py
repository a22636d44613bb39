"""Suffix arrays over words, searched for many patterns at once.

A shard is a list of word hashes in which a 0 ends every text. Its suffix
array lists the places of all words, ordered by the words from there on. All
suffixes that begin with a given sequence of words then stand side by side,
and a binary search finds them.
"""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of ``words`` in order of their first ``depth`` words or more."""

    def __init__(self, words: np.ndarray, depth: int):
        self.vocabulary, rank = np.unique(words, return_inverse=True)
        self.word = np.append(rank.astype(np.int64), 0)  # the 0 that ends texts sorts first
        self.order = self._sorted(depth) if len(words) else np.zeros(0, np.int64)

    def _sorted(self, depth: int) -> np.ndarray:
        """Double the number of ordered words each time, among suffixes that are still equal."""
        n = len(self.word) - 1
        key = (self.word[:-1] << 32) | self.word[1:]
        order = np.argsort(key)
        rank = np.zeros(n + 1, np.int64)
        block, places, known = np.ones(n, bool), np.arange(n), 2
        block[1:] = np.diff(key[order]) != 0
        while True:
            # rank: where the block of equal suffixes begins
            begins = np.maximum.accumulate(np.where(block, np.arange(n), 0)) if known == 2 else begins
            if known > 2:
                begins[places] = np.maximum.accumulate(np.where(block[places], places, 0))
            rank[order[places]] = begins[places] + 1
            alone = block & np.append(block[1:], True)
            places = places[~alone[places]]
            places = places[self.word[order[places]] > 0]
            if known >= depth or not len(places):
                return order
            at = order[places]
            key = (rank[at] << 32) | rank[np.minimum(at + known, n)]
            new = np.argsort(key)
            order[places], key = at[new], key[new]
            block[places[1:]] |= np.diff(key) != 0
            known *= 2

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """The ranks of other words here; -1 for 0 and for words that don't occur."""
        if not len(self.order):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where((self.vocabulary[at] == words) & (words != 0), at, -1)

    def common(self, at: np.ndarray, patterns: np.ndarray, begin: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words each suffix at ``at`` shares with the pattern that begins at ``begin``, up to ``most``."""
        same, left = np.zeros(len(at), np.int64), np.flatnonzero(most > 0)
        while len(left):
            k = same[left]
            left = left[self.word[np.minimum(at[left] + k, len(self.word) - 1)] == patterns[begin[left] + k]]
            same[left] += 1
            left = left[same[left] < most[left]]
        return same

    def search(self, patterns: np.ndarray, begin: np.ndarray, length: np.ndarray, after: bool = False) -> np.ndarray:
        """For each pattern, how many suffixes come before those that begin with it, or with ``after`` before and among them."""
        low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(self.order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            at, b, n = self.order[middle], begin[open_], length[open_]
            k = self.common(at, patterns, b, n)
            theirs = self.word[np.minimum(at + k, len(self.word) - 1)]
            less = np.where(k == n, after, theirs < patterns[np.minimum(b + k, len(patterns) - 1)])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        return low
