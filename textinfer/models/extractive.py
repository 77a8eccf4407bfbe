"""Extractive summarization: rank sentences by term frequency, with no trained model.

Sentence scoring follows Luhn (1958). With sampling enabled, sentences are sampled without
replacement, weighted by their scores (Efraimidis and Spirakis, 2006).

Operations are vectorized over a whole batch, in flat arrays with one entry per word or sentence.
Spark's higher-order functions can express the same, but are interpreted and several times slower.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textinfer.models.batches import to_list_array, list_sizes, split_words
from textinfer.models.generation import (
    INPUT_WINDOW,
    RESULT_TYPE,
    SummarySettings,
    seeded_uniform,
)

SENTENCE_END = "[.!?]$"


def _term_frequencies(terms: pa.DictionaryArray, row_indices: np.ndarray) -> np.ndarray:
    """Return the number of times each word occurs in its own document."""
    keys = row_indices * len(terms.dictionary) + terms.indices.to_numpy()
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _sentence_offsets(
    terms: pa.DictionaryArray, document_offsets: np.ndarray
) -> np.ndarray:
    is_sentence_end = pc.match_substring_regex(terms.dictionary, SENTENCE_END).take(
        terms.indices
    )
    return np.union1d(document_offsets, np.flatnonzero(is_sentence_end) + 1)


def _split_long_segments(offsets: np.ndarray, max_words: int) -> np.ndarray:
    """Insert offsets so that no segment has more than ``max_words`` words."""
    index_in_segment = np.arange(offsets[-1]) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return np.append(np.flatnonzero(index_in_segment % max_words == 0), offsets[-1])


class WeightedWords:
    """The words and term frequencies of a batch of documents, reusable across summaries."""

    def __init__(self, documents: pa.Array, truncation: bool) -> None:
        word_lists = split_words(documents, INPUT_WINDOW if truncation else None)
        self.nulls = documents.is_null()
        self.words = word_lists.flatten()
        self.first_word = word_lists.offsets.to_numpy()
        self.row_of_word = pc.list_parent_indices(word_lists).to_numpy()
        terms = pc.ascii_lower(self.words).dictionary_encode()
        self.weights = _term_frequencies(terms, self.row_of_word)
        self.sentence_bounds = _sentence_offsets(terms, self.first_word)

    def _choose(self, seeds: np.ndarray, settings: SummarySettings) -> np.ndarray:
        """Return a word mask for the top-ranked sentences that together reach ``min_length``."""
        offsets = self.sentence_bounds
        if settings.do_sample:
            # Without splitting, only the start of an overlong sentence could ever be sampled.
            offsets = _split_long_segments(offsets, settings.max_length)
        starts, sizes = offsets[:-1], np.diff(offsets)
        rows = self.row_of_word[starts]

        scores = np.add.reduceat(self.weights, starts) / sizes
        if settings.do_sample:
            scores = (
                np.log(seeded_uniform(seeds[rows], starts - self.first_word[rows]))
                / scores
            )
        order = np.lexsort((-scores, rows))
        higher_ranked_word_counts = (
            np.cumsum(sizes[order]) - sizes[order] - self.first_word[rows]
        )
        is_selected = np.empty(len(order), bool)
        is_selected[order] = higher_ranked_word_counts < settings.min_length
        return np.repeat(is_selected, sizes)

    def summarize(self, seeds: np.ndarray, settings: SummarySettings) -> pa.Array:
        """Return one result per document. Documents under ``min_length`` words are kept in full."""
        word_mask = self._choose(seeds, settings)
        word_counts = np.bincount(
            self.row_of_word[word_mask], minlength=len(self.nulls)
        )
        selected_words = to_list_array(self.words.filter(word_mask), word_counts)
        summaries = pc.list_slice(selected_words, 0, settings.max_length)
        fields = [
            pc.binary_join(summaries, " "),
            np.diff(self.first_word),
            list_sizes(summaries),
        ]
        return pa.StructArray.from_arrays(fields, RESULT_TYPE.names, mask=self.nulls)
