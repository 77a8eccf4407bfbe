"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized queries."""

import numpy as np

from textinfer.llm.words import sizes_to_offsets, find_run_starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each round.
    """
    size = len(text)
    suffixes, tied = np.arange(size), np.arange(size)
    ranks = sizes_to_offsets(np.bincount(text))[text]
    prefix_length = 1
    while len(tied):
        tied_suffixes = suffixes[tied]
        keys = ranks[tied_suffixes] * size + ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        suffixes[tied] = tied_suffixes = tied_suffixes[order]
        group_starts = find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied_suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )

    def partitioned(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their indices in a stable, zeros-first partition."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree with one bit vector per level (the matrix layout of Claude et al., 2015)."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        max_symbol = int(symbols.max())
        for level in range(max_symbol.bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = find_run_starts(symbols)
        self._leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.partitioned(positions, symbols >> level & 1)
        return positions - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector[positions]
            symbols |= bits.astype(np.int64) << level
            positions = bit_vector.partitioned(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """Counts and locates phrases in a text without storing the text itself.

    The text must end in a unique 0 sentinel. One in every ``sample_rate`` suffix positions is
    stored; the rest are recovered by LF-mapping.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 16) -> None:
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        A phrase is ``symbols[start:start + length]`` and must use only symbols found in the text.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, self._smaller[-1])
        active, matched_length = np.arange(len(starts)), 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            for bound in (low, high):
                bound[active] = self._smaller[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > matched_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbols_and_ranks(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
