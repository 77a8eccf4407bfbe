"""Vectorized word tokenization for batches of texts, and related NumPy array helpers."""

import re
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word character classes: anything except ASCII whitespace; or ASCII digits, lowercase ASCII
# letters and all non-ASCII characters. Both match identically on code points and on UTF-8 bytes.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of each ``(left, right)`` pair."""
    return mix(left * GOLDEN_GAMMA + np.asarray(right).astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Groups must cover disjoint, ascending ranges."""
    order = np.argsort(starts)
    group_ids = group_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (group_ids[1:] != group_ids[:-1])
    return (
        group_ids[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


@cache
def _build_byte_lookup(word_class: str) -> bytes:
    return bytes(
        bool(re.match(word_class.encode(), bytes([byte]))) for byte in range(256)
    )


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_class: str = NOT_SPACE, *, lower: bool = False
    ) -> Self:
        """Split UTF-8 texts into runs of ``word_class``.

        ``lower`` lowercases ASCII letters only. Null texts are treated as empty.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        # The padding lets ``hashes`` read eight bytes from any position of the last word.
        data = b" ".join([b"", *texts.to_pylist(), b" " * 7])
        data = data.lower() if lower else data
        in_word = np.frombuffer(data.translate(_build_byte_lookup(word_class)), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head_chunks = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(head_chunks) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = uint64_view[self.starts[word_indices] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        np.add.at(hashes, word_indices, combine_hashes(mix(tail_chunks), offsets))
        return hashes

    def character_spans(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to code point ranges relative to the start of each text."""
        continuation_offsets = np.flatnonzero(
            (np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_offsets = to_char_offsets(self.text_starts[self.text_of(first)])
        return (
            to_char_offsets(self.starts[first]) - text_offsets,
            to_char_offsets(self.ends[end - 1]) - text_offsets,
        )
