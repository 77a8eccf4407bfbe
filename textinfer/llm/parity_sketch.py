"""Parity sketches of shingle sets (based on Mitzenmacher et al., 2014) and their join keys.

A sketch is an array of 64-bit blocks. Each shingle is XORed into one block: it flips one of the low
16 bits, and adds its hash to the checksum in the other 48. Shared shingles cancel when two sketches
are XORed, so the Hamming distance of the low bits is at most the symmetric difference, and sets
that differ in ``d`` shingles differ in at most ``d`` blocks.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from textinfer.llm.words import (
    WordSpans,
    sizes_to_offsets,
    combine_hashes,
    concat_ranges,
)

# Maximum set size of each band. Two sets are compared in the band of the smaller set.
BAND_LIMITS = np.unique(np.ceil(1.5 ** np.arange(55)).astype(np.int64))
BAND_BITS = 6

_PARITY_BITS = 16
_PARITY_MASK = np.uint64((1 << _PARITY_BITS) - 1)
_MAX_LOAD = 255


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set ``i`` is the sorted slice ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sketch(
        self, set_indices: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sketch blocks of the given sets and each block's shingle count."""
        sizes = self.sizes[set_indices]
        offsets = sizes_to_offsets(widths)
        hashes = self.hashes[concat_ranges(self.bounds[set_indices], sizes)]
        block_indices = (hashes >> 33).view(np.int64) * np.repeat(widths, sizes) >> 31
        block_indices += np.repeat(offsets[:-1], sizes)
        blocks = np.zeros(offsets[-1], np.uint64)
        xor_masks = hashes << _PARITY_BITS | np.uint64(1) << (hashes & _PARITY_BITS - 1)
        np.bitwise_xor.at(blocks, block_indices, xor_masks)
        return blocks, np.bincount(block_indices, minlength=len(blocks))


def symmetric_difference_lower_bound(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference between one set and each of the others."""
    difference = sketch ^ other_sketches
    flipped_bits = np.bitwise_count(difference & _PARITY_MASK)
    # If only the checksum differs, at least two shingles collided on the same parity bit.
    has_collision = (flipped_bits == 0) & (difference != 0)
    return flipped_bits.sum(axis=1, dtype=np.int64) + 2 * has_collision.sum(axis=1)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and a threshold from 0.5 to 1"
            )

    def exact_set(self, text: bytes | None) -> set[tuple[bytes, ...]]:
        words = (text or b"").lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> ShingleSets:
        words = WordSpans.of(texts, lower=True)
        # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], self.words), 0)
        hashes = padded
        for offset in range(1, self.words):
            hashes = combine_hashes(hashes[:-1], padded[offset:])
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        hashes = hashes[
            concat_ranges(sizes_to_offsets(words.counts + self.words)[:-1], counts)
        ]
        bounds = sizes_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[bounds[:-1][counts > 0]] = True
        return ShingleSets(hashes[is_first], sizes_to_offsets(is_first)[bounds])

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return size * self.threshold.denominator // self.threshold.numerator - size

    def allows(self, total_size: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Check whether two sets with this total size and symmetric difference meet the threshold."""
        intersection = total_size - difference
        union = total_size + difference
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def width(self, size: np.ndarray) -> np.ndarray:
        """Return the block count: about twice as many as can differ, so the fullest can be picked."""
        return 2 * self.max_difference(size) + 8

    @property
    def spare_keys(self) -> np.ndarray:
        """The number of a set's keys that may be dropped as too frequent, per band."""
        return self.max_difference(BAND_LIMITS) // 3 + 1

    def keys(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the join keys, with the band in their low bits, and the set index of each key.

        In every band that could contain a similar set, a set emits keys for its fullest blocks: the
        number that can differ, plus one, plus ``spare_keys``. By the pigeonhole principle, similar
        but unequal sets then share more than ``spare_keys`` keys.
        """
        sizes = sets.sizes
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band, max_band = np.searchsorted(BAND_LIMITS, [min_match_sizes, sizes])
        n_bands = (max_band - min_band + 1) * (self.max_difference(sizes) > 0)
        set_indices = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(min_band, n_bands)
        widths = self.width(BAND_LIMITS[bands])
        blocks, loads = sets.sketch(set_indices, widths)

        starts = sizes_to_offsets(widths)[:-1]
        sort_keys = np.repeat(np.arange(1, len(widths) + 1) * (_MAX_LOAD + 1), widths)
        sort_keys -= np.minimum(loads, _MAX_LOAD)
        by_load_desc = np.sort(sort_keys << 32 | np.arange(len(blocks))) & 0xFFFFFFFF
        max_differences = self.max_difference(
            np.minimum(sizes[set_indices], BAND_LIMITS[bands])
        )
        n_keys = max_differences + 1 + self.spare_keys[bands]
        block_indices = by_load_desc[concat_ranges(starts, n_keys)]
        keys = (
            combine_hashes(
                blocks[block_indices], block_indices - np.repeat(starts, n_keys)
            )
            << BAND_BITS
        )
        return keys | np.repeat(bands, n_keys).view(np.uint64), np.repeat(
            set_indices, n_keys
        )
