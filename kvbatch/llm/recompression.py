"""Names for stretches of text that are the same wherever the text is the same.

Recompression shortens a sequence of words in rounds: first every run of one word
becomes a symbol, then, round by round, every pair of neighbours of which the first
is a left and the second a right symbol. Which side a symbol takes is drawn from its
name, anew each round, and names are hashes of what they stand for. Equal stretches
are therefore named alike everywhere, except for a few symbols at both ends, which
may have joined what lies outside.
"""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
#: Rounds after the one that joins runs. They give symbols of two to three words.
ROUNDS = 2
#: So many neighbouring symbols make a name, about seven words.
TOGETHER = 3


def name_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    mixed = left * FACTOR + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= SPREAD
    return mixed ^ (mixed >> np.uint64(32))


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the least of ``values[low:high]`` is, the first one if several are."""
    out, best, step = np.zeros(len(low), np.int64), np.arange(len(values)), 1
    while True:  # best: the least of ``step`` values from each place on
        fits = np.flatnonzero((high - low >= step) & (high - low < 2 * step))
        first, last = best[low[fits]], best[high[fits] - step]
        out[fits] = np.where(values[first] <= values[last], first, last)
        if not len(low) or (high - low).max() < 2 * step:
            return out
        first, last = best[:-step], best[step:]
        best = np.where(values[first] <= values[last], first, last)
        step *= 2


def _join_runs(symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    heads = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    number = np.cumsum(heads) - 1
    starts = np.flatnonzero(heads)
    length = np.diff(np.append(starts, len(symbols))).astype(np.uint64)
    joined = np.where(length > 1, name_pairs(symbols[starts], length), symbols[starts])
    return joined, heads, number[low] + 1, number[high - 1]


def _join_pairs(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    right = (symbols >> np.uint64(7 * step)) & np.uint64(1) == 1
    at = np.flatnonzero(~right[:-1] & right[1:])
    joined, heads = symbols.copy(), np.ones(len(symbols), bool)
    joined[at] = name_pairs(symbols[at], symbols[at + 1])
    heads[at + 1] = False
    number = np.cumsum(heads) - 1
    # A right symbol at the front may belong to what lies before, a left one at the end to what follows.
    return joined[heads], heads, number[low + right[low]], number[high - 1 - ~right[high - 1]] + 1


def inner_symbols(words: np.ndarray, width: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``width`` words (unsigned hashes): the name of some
    neighbouring symbols inside it, and the place of the first of them.

    The symbols come from the last round in which TOGETHER of them are certain to be
    named like this in every copy of the window. Where there are more, those with the
    least name are taken, so that neighbouring windows mostly agree.
    """
    symbols, places = words, np.arange(len(words))
    low = np.arange(len(words) - width + 1)
    high = low + width  # the certain symbols of a window are those from low up to high
    windows = np.arange(len(low))
    names, firsts = np.zeros(len(low), np.uint64), np.zeros(len(low), np.int64)
    for step in range(rounds + 2):
        if step <= rounds:
            joined, heads, next_low, next_high = (
                _join_pairs(symbols, low, high, step) if step else _join_runs(symbols, low, high)
            )
            goes_on = next_high - next_low >= TOGETHER
        else:
            goes_on = np.zeros(len(low), bool)
        ends = np.flatnonzero(~goes_on)
        if len(ends):
            together = min(TOGETHER, width)
            grams = symbols[: len(symbols) - together + 1]
            for i in range(1, together):
                grams = name_pairs(grams, symbols[i : len(grams) + i])
            best = _least_between(grams, low[ends], high[ends] - together + 1)
            names[windows[ends]], firsts[windows[ends]] = grams[best], places[best]
        if not goes_on.any():
            break
        symbols, places = joined, places[heads]
        windows, low, high = windows[goes_on], next_low[goes_on], next_high[goes_on]
    return names, firsts


class Stretches:
    """Hashes of any stretch of a sequence, from sums over the whole of it."""

    def __init__(self, words: np.ndarray, factor: int):
        back = pow(factor, -1, 1 << 64)
        powers = np.full(len(words) + 1, factor, np.uint64)
        self._back = np.full(len(words) + 1, back, np.uint64)
        powers[0] = self._back[0] = 1
        self._back = np.cumprod(self._back)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * np.cumprod(powers)[:-1])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._back[start]
