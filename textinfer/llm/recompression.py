"""Recompression (Jeż, 2015) of word sequences, and anchor symbol selection for word windows.

Each round replaces every run of equal symbols, then every left-right symbol pair, with a new symbol.
A symbol's name is a hash of what it replaces, and one bit of that hash marks it as left or right.
All tasks therefore compress consistently without sharing a dictionary, and identical passages get
the same symbols except near their boundaries, where the surrounding words affect the result.

Every symbol records its context: the range of words inspected to form it. The same symbol forms
wherever those words occur, so a symbol whose context lies inside a window appears in every copy of
that window.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from textinfer.llm.words import combine_hashes

# Each round merges a quarter of all adjacent pairs, so symbol length grows by this factor.
_GROWTH_FACTOR = 4 / 3
_SHORT_PENALTY = 3
_FITNESS_BITS, _KEY_BITS, _INDEX_BITS = 8, 24, 32


class Symbols(NamedTuple):
    """A symbol sequence. Symbol ``i`` spans ``starts[i]:ends[i]``, with context ``low[i]:high[i]``."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field.take(indices) for field in self))

    def within(self, window: int, n_words: int) -> "Symbols":
        """Return the symbols whose context is in bounds and at most ``window`` words long."""
        fits = (
            (self.high - self.low <= window) & (self.low >= 0) & (self.high <= n_words)
        )
        return self.take(np.flatnonzero(fits))

    def neighbour_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous symbol's context start and the next symbol's context end."""
        return np.insert(self.low[:-1], 0, -1), np.append(
            self.high[1:], self.ends[-1] + 1
        )

    def merge(
        self, first_indices: np.ndarray, last_indices: np.ndarray, names: np.ndarray
    ) -> "_Step":
        """Replace each inclusive range of symbols with a single new symbol."""
        deltas = np.zeros(len(self.names) + 1, np.int8)
        deltas[first_indices + 1], deltas[last_indices + 1] = 1, -1
        self.names[first_indices], self.ends[first_indices] = (
            names,
            self.ends[last_indices],
        )
        self.high[first_indices] = self.high[last_indices]
        drop_mask = np.cumsum(deltas[:-1], dtype=np.int8)
        return self.take(np.flatnonzero(drop_mask == 0)), self.take(first_indices)


# Result of a compression step: the updated sequence and the newly created symbols.
type _Step = tuple[Symbols, Symbols]


def _compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> _Step:
    names, starts, ends, low, high = symbols
    # One mismatched word proves that a neighbour differs. Otherwise its full context is needed.
    prev_low, next_high = symbols.neighbour_contexts()
    first_words = word_hashes.take(starts)
    last_words = word_hashes.take(ends - 1)
    low = np.where(
        last_words == np.roll(last_words, 1), prev_low, np.minimum(low, starts - 1)
    )
    high = np.where(
        first_words == np.roll(first_words, -1), next_high, np.maximum(high, ends + 1)
    )
    run_bounds = np.flatnonzero(
        np.diff(names[1:] == names[:-1], prepend=False, append=False)
    )
    first_indices = run_bounds[::2]
    last_indices = run_bounds[1::2]
    run_names = combine_hashes(names[first_indices], last_indices - first_indices)
    return Symbols(names, starts, ends, low, high).merge(
        first_indices, last_indices, run_names
    )


def _compress_pairs(symbols: Symbols, level: int) -> _Step:
    names, starts, ends, low, high = symbols
    is_left = (names & np.uint64(1 << level)) != 0
    # A left symbol's context extends over the next symbol, a right symbol's over the previous one.
    prev_low, next_high = symbols.neighbour_contexts()
    low = np.where(is_left, low, prev_low)
    high = np.where(is_left, next_high, high)
    left_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    pair_names = combine_hashes(names[left_indices], names[left_indices + 1])
    return Symbols(names, starts, ends, low, high).merge(
        left_indices, left_indices + 1, pair_names
    )


def recompress(word_hashes: np.ndarray, n_levels: int) -> Iterator[Symbols]:
    """Yield the symbols created by each compression step. ``word_hashes`` must not be empty."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(
        word_hashes.copy(), positions, positions + 1, positions, positions + 1
    )
    for level in range(n_levels):
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, level)
        yield from (runs, pairs)


def _max_over_ranges(
    base: np.ndarray, first_indices, last_indices, values: np.ndarray
) -> np.ndarray:
    """Return, per position, the maximum of ``base`` and all values whose range covers it."""
    powers = np.frexp((last_indices - first_indices + 1).astype(np.float32))[1] - 1
    maxima = np.zeros_like(base)
    # Cover each range with two power-of-two blocks, then propagate each block's value to its halves.
    for power in range(powers.max(initial=0), -1, -1):
        size = 1 << power
        selected = np.flatnonzero(powers == power)
        maxima[size:] = np.maximum(maxima[size:], maxima[:-size])
        np.maximum.at(maxima, first_indices[selected], values[selected])
        np.maximum.at(maxima, last_indices[selected] - size + 1, values[selected])
    return np.maximum(maxima, base)


def select_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor symbol index for the window at each position, and the symbol keys.

    A key combines a symbol's name with its context. Among the symbols whose context it contains, a
    window selects the one whose context is closest to half the window length: longer contexts cover
    few windows, and shorter ones match by chance. If there is none, it falls back to its first word.
    Identical windows at different positions select different symbols with the same key.
    """
    target_length = max(window // 2, 2)
    symbols_by_step = recompress(
        word_hashes, math.ceil(math.log(target_length, _GROWTH_FACTOR))
    )
    candidates = (
        symbols.within(window, len(word_hashes)) for symbols in symbols_by_step
    )
    names, _, _, low, high = map(np.concatenate, zip(*candidates))
    prefix_sums = np.insert(np.cumsum(word_hashes), 0, 0)
    keys = np.concatenate(
        [word_hashes, combine_hashes(names, prefix_sums[high] - prefix_sums[low])]
    )
    penalty = np.maximum(
        high - low - target_length, _SHORT_PENALTY * (target_length - high + low)
    )
    fitness = np.maximum((1 << _FITNESS_BITS) - 1 - penalty, 1).astype(np.uint64)
    ranks = (
        fitness << _KEY_BITS | keys[len(word_hashes) :] >> 64 - _KEY_BITS
    ) << _INDEX_BITS
    word_indices, symbol_indices = np.split(
        np.arange(len(keys), dtype=np.uint64), [len(word_hashes)]
    )
    best = _max_over_ranges(
        word_indices, np.maximum(high - window, 0), low, ranks | symbol_indices
    )
    return (best & np.uint64((1 << _INDEX_BITS) - 1)).view(np.int64), keys
