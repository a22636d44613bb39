"""Find and hash the words of many texts at once with numpy.

A word is a longest run of ASCII digits, ASCII letters and characters beyond
ASCII; case is ignored for A to Z. In UTF-8 every byte of a character beyond
ASCII is 0x80 or more, so words can be found byte by byte.

Two words are taken as equal when their 64-bit hashes are equal. The hash is a
polynomial over random byte values, so that running sums give the hash of
every word, and of every word's beginning, without a loop over words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("0"):ord("9") + 1] = _IN_WORD[ord("a"):ord("z") + 1] = _IN_WORD[ord("A"):ord("Z") + 1] = _IN_WORD[128:] = True
_VALUE = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Words in order: first and past-the-end byte, hash, and each text's first word (with the total added)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    #: One row per length asked for: the hash of each word's first bytes, or 0 where the word isn't longer.
    prefix: np.ndarray


def _tables(n: int) -> list[np.ndarray]:
    """The powers of the base and of its inverse, for at least ``n`` places."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * _PIECE)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[:] = both
    return _powers


def _mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    h = h + np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h[h == 0] = 1
    return h


def find_words(data: np.ndarray, bounds: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words:
    """The words of the texts whose bytes lie in ``data`` between consecutive ``bounds``.

    No hash is 0.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] |= inside[1:-1][edges]
    closes[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, begun = np.empty(len(start), np.uint64), np.zeros((len(prefixes), len(start)), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(start, start[at] + _PIECE)))
        lo, hi = start[at], end[to - 1]
        power, inverse = _tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_VALUE[data[lo:hi]] * power[:hi - lo], out=sums[1:])
        s, e = start[at:to] - lo, end[at:to] - lo
        hashes[at:to] = _mixed((sums[e] - sums[s]) * inverse[s])
        for row, length in zip(begun, prefixes, strict=True):
            longer = np.flatnonzero(e - s > length)
            a = s[longer]
            row[at + longer] = _mixed((sums[a + length] - sums[a]) * inverse[a], length)
        at = to
    return Words(start, end, hashes, np.searchsorted(start, bounds), begun)
