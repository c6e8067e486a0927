"""A compressed full-text index over sequences of numbers: FM-index on a wavelet matrix."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitRanks:
    """A packed bit array that tells how many ones precede a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.append(0, counts[:-1])
        self.ones = int(counts[-1])

    def __call__(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (_ONE << (place & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Finds patterns of exactly ``context`` symbols in ``text`` (symbols 0, 1, ...).

    Suffixes are sorted by their first ``context`` symbols and then by place, so the first
    row of a pattern's interval is its first occurrence.
    """

    def __init__(self, text: np.ndarray, context: int):
        self.context, n = context, len(text)
        order, rank, known = np.argsort(text, kind="stable"), text.astype(np.int64), 1
        while known < context:
            step = min(known, context - known)
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1
            key = rank * (n + 2) + after
            order = np.argsort(key, kind="stable")
            turns = np.append(False, key[order[1:]] != key[order[:-1]])
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(turns)
            known += step
        self.places = order
        self.starts = np.append(0, np.cumsum(np.bincount(text)))
        left = text[order - 1]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (left >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), n - int(ones.sum())))
            left = np.concatenate([left[~ones], left[ones]])

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of patterns after one more symbol is put in front of each."""
        first = np.zeros(len(symbol), np.int64)
        for bit, ranks, zeros in self.levels:
            ones = (symbol >> bit & 1).astype(bool)
            first, low, high = (np.where(ones, zeros + r, p - r) for p, r in ((p, ranks(p)) for p in (first, low, high)))
        start = self.starts[symbol]
        return start + low - first, start + high - first

    def earlier(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the ``context`` symbols of ``text``, which the index holds, at each place of ``at`` also start before it."""
        found = np.zeros(len(at), bool)
        open_, low, high = np.arange(len(at)), np.zeros(len(at), np.int64), np.full(len(at), len(self.places))
        for k in range(self.context - 1, -1, -1):
            low, high = self.extended(text[at[open_] + k], low, high)
            # A pattern that occurs once is the one that was asked for.
            more = high - low > 1
            open_, low, high = open_[more], low[more], high[more]
        found[open_] = self.places[low] < at[open_]
        return found
