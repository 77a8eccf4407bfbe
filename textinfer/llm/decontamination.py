"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Each task indexes the words of its documents one shard at a time, searches the index for every
benchmark phrase, and merges the matches into spans. No shuffle is needed, and words are compared
by value rather than by hash.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textinfer.llm.fm_index import FmIndex
from textinfer.llm.tables import Columns, add_struct_column, column
from textinfer.llm.words import (
    LETTER_OR_DIGIT,
    WordSpans,
    sizes_to_offsets,
    merge_spans,
    concat_ranges,
)
from textinfer.models.batches import to_list_array
from textinfer.models.sharing import share_table
from textinfer.partitioning import MEGABYTE

CONTAMINATION_SCHEMA = """n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint>>"""

_END_OF_SHARD, _END_OF_DOCUMENT, _FIRST_WORD = range(3)


@dataclass(frozen=True)
class _BenchmarkPhrases:
    """Dictionary-encoded benchmark words and the n-gram windows to search for."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.DictionaryArray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        words = WordSpans.of(
            items["text"].combine_chunks(), LETTER_OR_DIGIT, lower=True
        )
        encoded = words.to_arrow().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        window_counts = (words.counts - lengths + 1) * (lengths > 0)
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            concat_ranges(words.bounds[:-1], window_counts),
            lengths[item_indices],
            pa.DictionaryArray.from_arrays(
                item_indices, items["item_id"].combine_chunks()
            ),
        )


def _index_shard(words: WordSpans) -> tuple[FmIndex, pa.Array]:
    """Build an FM-index over a shard's documents and return it with its vocabulary."""
    encoded = words.to_arrow().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT
    )
    symbols[-1] = _END_OF_SHARD
    return FmIndex(symbols), encoded.dictionary


def _find_occurrences(
    words: WordSpans, phrases: _BenchmarkPhrases
) -> tuple[pa.Table, pa.Table]:
    """Return the matches of each distinct phrase in a shard and a phrase-to-item mapping."""
    index, vocabulary = _index_shard(words)
    codes = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.words]
    )
    oov_cumsum = sizes_to_offsets(codes < 0)
    candidates = np.flatnonzero(
        oov_cumsum[phrases.starts + phrases.lengths] == oov_cumsum[phrases.starts]
    )
    lengths = phrases.lengths[candidates]
    rows, counts = index.search(
        codes + _FIRST_WORD, phrases.starts[candidates], lengths
    )

    has_match = counts > 0
    match_ranges = np.stack([rows, counts, lengths])[:, has_match]
    (rows, counts, lengths), inverse = np.unique(
        match_ranges, axis=1, return_inverse=True
    )
    phrase_ids = np.repeat(np.arange(len(rows)), counts)
    positions = index.locate(concat_ranges(rows, counts))
    doc_indices = (
        np.searchsorted(sizes_to_offsets(words.counts + 1), positions, side="right") - 1
    )
    starts = positions - doc_indices
    matches = {
        "phrase": phrase_ids,
        "doc": doc_indices,
        "first": starts,
        "end": starts + lengths[phrase_ids],
    }
    item_ids = phrases.item_ids.take(candidates[has_match]).dictionary_decode()
    return pa.table(matches), pa.table({"phrase": inverse, "item_id": item_ids})


def _scan_shard(
    texts: pa.Array, phrases: _BenchmarkPhrases, min_percent: int
) -> Columns:
    words = WordSpans.of(texts, LETTER_OR_DIGIT, lower=True)
    matches, phrase_items = _find_occurrences(words, phrases)
    doc_indices, starts, ends = merge_spans(
        *(matches[c].to_numpy() for c in ("doc", "first", "end"))
    )
    n_hit = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        words.character_spans(starts, ends), ["start", "end"]
    )
    joined = (
        matches.group_by(["doc", "phrase"]).aggregate([]).join(phrase_items, "phrase")
    )
    items = joined.drop_null().group_by(["doc", "item_id"]).aggregate([])
    items = items.sort_by([("doc", "ascending"), ("item_id", "ascending")])
    n_items = np.bincount(items["doc"].to_numpy(), minlength=len(texts))
    return [
        words.counts,
        n_hit,
        (n_hit > 0) & (100 * n_hit >= min_percent * words.counts),
        to_list_array(items["item_id"].combine_chunks(), n_items),
        to_list_array(spans, np.bincount(doc_indices, minlength=len(texts))),
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 * MEGABYTE,
    output: str = "contamination",
) -> DataFrame:
    """Append each document's overlap with a benchmark as a ``CONTAMINATION_SCHEMA`` struct.

    Words are runs of letters and digits, with ASCII letters lowercased. A phrase is ``window``
    consecutive words of a benchmark item, or all words of a shorter item. ``n_hit`` counts the
    words covered by any match, and ``spans`` gives the matched ranges as zero-based, end-exclusive
    code point offsets. A document is ``contaminated`` if at least one word, and at least
    ``min_percent`` percent of its words, are matched. ``item_ids`` are sorted as strings.

    Null and empty texts have no words, in either input. Duplicate items are listed once; items
    with a null id still match but are omitted from ``item_ids``. Each document row is processed
    independently, and a text longer than ``shard_bytes`` is indexed without splitting. An existing
    ``output`` column is replaced. Every shard is searched for every phrase, so increase
    ``shard_bytes`` for a large benchmark.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        column(item_key).cast("string").alias("item_id"),
        column(item_text).cast("string").alias("text"),
    )
    phrases = share_table(items, partial(_BenchmarkPhrases.of, window=window))

    def search_shard(texts: pa.Array) -> Columns:
        return _scan_shard(texts, phrases.value, min_percent)

    return add_struct_column(
        docs, text, output, search_shard, CONTAMINATION_SCHEMA, shard_bytes
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping spans from the text. Returns null for null text."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))
