"""A compressed full-text index of word sequences: a wavelet matrix over their Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` or more symbols that follow, by doubling the compared length."""
    rank, width = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        width *= 2
        if width >= depth or width >= len(symbols):
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(False, key[order][1:] != key[order][:-1]))


class Bits:
    """A bit vector with constant-time counts: 64 bits a word and one total for each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.concatenate([[0], counts[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(counts[-1])

    def ones(self, upto: np.ndarray) -> np.ndarray:
        at = upto >> 6
        mask = (np.uint64(1) << (upto & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & mask)


class FMIndex:
    """Counts how often sequences of symbols occur in a text of symbols from 0."""

    def __init__(self, symbols: np.ndarray, depth: int):
        last = np.roll(symbols, 1)[suffix_order(symbols, depth)]
        self.size = len(symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels: list[tuple[int, Bits]] = []
        for level in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            bits = (last >> level & 1).astype(np.uint8)
            self.levels.append((level, Bits(bits)))
            last = np.concatenate([last[bits == 0], last[bits == 1]])

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> level & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the matches that ``symbol`` stands in front of."""
        start = self._descend(symbol, np.zeros_like(low))
        return (self.first[symbol] + self._descend(symbol, low) - start,
                self.first[symbol] + self._descend(symbol, high) - start)

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Which of the windows ``text[start:start + length]`` occur at least twice, by backward search side by side."""
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size, np.int64)
        for back in reversed(range(length)):
            low, high = self.extend(text[starts[alive] + back], low, high)
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        found = np.zeros(len(starts), bool)
        found[alive] = True
        return found
