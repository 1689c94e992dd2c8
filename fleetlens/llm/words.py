"""Words of many texts at once as arrays of 64-bit hashes."""

from __future__ import annotations

import functools

import numpy as np

from fleetlens.llm.codepoints import codepoints

BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: np.uint64) -> np.ndarray:
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]), dtype=np.uint64)

    return up(BASE), up(_INVERSE)


def word_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, ends, bounds)`` of all words, parted by U+0020 and U+0009 to U+000D.

    ``starts`` and ``ends`` are code points of the joined texts; the words of
    text i are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    cp, at = codepoints(texts)
    gap = (cp == 32) | ((cp >= 9) & (cp <= 13))
    first = np.zeros(len(cp) + 1, bool)
    first[at] = True  # a text's start parts words too
    inside = np.append(~gap, False)
    starts = np.flatnonzero(inside & (first | np.append(True, gap)))
    ends = np.flatnonzero(np.append(False, ~gap) & (first | np.append(gap, True)))
    up, down = _powers(1 << max(10, int(len(cp)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((cp + np.uint64(1)) * up[:len(cp)], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, at)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(values, text_of)``: hashes of every ``size`` consecutive words of one text.

    A text of fewer words has one shingle, of all of them; an empty one has none.
    """
    counts = np.diff(bounds)
    short = (counts > 0) & (counts < size)
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = rolled * BASE + hashes[i:i + len(rolled)]
    text_of = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(text_of[:len(rolled)] == text_of[size - 1:]) if len(rolled) else np.zeros(0, np.int64)
    few = [np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True)
           for a, b in zip(bounds[:-1][short], bounds[1:][short])]
    values = np.concatenate([mix(rolled[whole]), *few])
    owner = np.concatenate([text_of[whole], np.flatnonzero(short)])
    order = np.argsort(owner, kind="stable")
    return values[order], owner[order]
