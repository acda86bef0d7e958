"""A compressed full-text index over a sequence of numbers, with NumPy.

The index holds the Burrows-Wheeler transform of the text in a wavelet
matrix: one bit vector per bit of the symbols, with a running count every 64
bits. A backward step narrows the range of text positions that start with a
pattern when one symbol is put in front of it. Steps run on whole arrays of
patterns at once.

Suffixes are sorted by their first ``DEPTH`` symbols only, so patterns may be
that long at most.
"""

from __future__ import annotations

import numpy as np

DEPTH = 32


class BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.counts = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int64)

    def ones_before(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of a symbol in any prefix, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for b in reversed(range(bits)):
            bit = (symbols >> b) & 1
            vector = BitVector(bit)
            self.levels.append((b, vector, len(symbols) - int(vector.counts[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def select(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where prefix ``i`` ends among the symbols equal to ``symbol`` in the last level's order."""
        for b, vector, zeros in self.levels:
            ones = vector.ones_before(i)
            i = np.where((symbol >> b) & 1, zeros + ones, i - ones)
        return i


class FMIndex:
    """Index of ``text``, an array of symbols from 1; 0 is kept for the end."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        n = len(text)
        rank, self.order_at = text, {}
        for step in (1, 2, 4, 8, 16):
            following = np.zeros(n, dtype=np.int64)
            following[: n - step] = rank[step:] + 1
            key = rank * (n + int(text.max()) + 2) + following
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            rank = np.empty(n, dtype=np.int64)
            rank[self.suffixes] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            self.order_at[2 * step] = rank
        before = text[self.suffixes - 1]
        bits = max(1, int(text.max()).bit_length())
        self.wavelet = WaveletMatrix(before, bits)
        # The last level groups equal symbols; the difference of two ends there counts them.
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))])
        self.smaller = smaller[:-1]
        self.base = self.wavelet.select(np.arange(len(self.smaller)), np.zeros(len(self.smaller), dtype=np.int64))
        self.n = n

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range of suffixes to those that follow ``symbol``."""
        ends = self.wavelet.select(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        shift = self.smaller[symbol] - self.base[symbol]
        return ends[: len(low)] + shift, ends[len(low) :] + shift

    def same_prefix(self, length: int) -> np.ndarray:
        """For each suffix in order, whether it starts with the same ``length`` symbols (16 to 32) as the one before."""
        half = self.order_at[16]
        second = np.append(half[length - 16 :], np.full(length - 16, -1))
        a, b = self.suffixes[1:], self.suffixes[:-1]
        return np.concatenate([[False], (half[a] == half[b]) & (second[a] == second[b])])
