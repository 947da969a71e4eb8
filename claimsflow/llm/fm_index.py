"""A compressed full-text index over sequences of symbols (FM-index).

The Burrows-Wheeler transform of a shard lies in a wavelet matrix: one packed bit
vector per bit of the symbols, with a running count for every 64 bits. Backward
search extends a pattern to the left by one symbol per step and keeps the range
of suffixes that start with it. Many patterns are searched together.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words)))).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FmIndex:
    """Index of ``text`` for patterns of at most ``depth`` symbols; symbol 0 separates documents."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, span = text.astype(np.int64), 1
        while span < depth:  # sort suffixes by twice as many symbols each time
            ahead = np.zeros_like(rank)
            ahead[:-span] = rank[span:]
            _, rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)
            span *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        symbols = text[self.suffixes - 1]
        self.size, top = len(text), int(text.max(initial=0))
        self.levels: list[tuple[int, BitVector, int]] = []
        starts = np.zeros(top + 1, np.int64)
        every = np.arange(top + 1)
        for shift in range(max(1, top.bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            level = (shift, BitVector(bits), int(len(bits) - bits.sum()))
            self.levels.append(level)
            starts = self._down(level, every, starts)
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))[:-1]))
        self.shift = smaller - starts

    @staticmethod
    def _down(level: tuple[int, BitVector, int], symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        shift, bits, zeros = level
        ones = bits.ones(at)
        return np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Move range ends from a pattern P to the pattern ``symbol`` + P."""
        for level in self.levels:
            at = self._down(level, symbol, at)
        return at + self.shift[symbol]


def earlier_windows(values: np.ndarray, begins: np.ndarray, window: int) -> np.ndarray:
    """Which windows of ``window`` values also start earlier in the shard.

    Each document streams through the index from its right end. A search stops
    as soon as its range holds one suffix only, so the length it reaches is the
    matching statistic of that place; places that reach ``window`` are reported
    unless they are the first of their range.
    """
    _, symbols = np.unique(values, return_inverse=True)
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    text = np.zeros(len(values) + len(begins) - 1, np.int64)
    place = np.arange(len(values)) + row
    text[place] = symbols + 1
    index = FmIndex(text, window)
    start = np.flatnonzero(np.arange(len(values)) + window <= begins[row + 1])
    at, low = place[start], np.zeros(len(start), np.int64)
    high = low + index.size
    for step in range(window - 1, -1, -1):
        ends = index.extend(np.tile(text[at + step], 2), np.concatenate((low, high)))
        low, high = ends[:len(at)], ends[len(at):]
        shared = high - low > 1
        at, low, high, start = at[shared], low[shared], high[shared], start[shared]
    found = np.zeros(len(values), bool)
    if len(at):
        lows, first, which = np.unique(low, return_index=True, return_inverse=True)
        bounds = np.stack((lows, high[first]), axis=1).ravel()
        earliest = np.minimum.reduceat(np.append(index.suffixes, index.size), bounds)[::2]
        found[start[earliest[which] < at]] = True
    return found
