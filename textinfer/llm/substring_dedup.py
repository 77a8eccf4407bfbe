"""Substring deduplication: remove repeated word sequences of a given length.

1. Recompression assigns each word window an anchor symbol shared by all its duplicates. Roughly one
   anchor per five words is shuffled to find the anchors that occur more than once.
2. Only the candidate passages around those anchors are verified: identical passages by SHA-256, and
   the remaining distinct passages window by window, using a 128-bit hash of the words.
3. Windows with an earlier occurrence are merged into spans and removed from their documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.text import digest
from textinfer.llm import repeats
from textinfer.llm.recompression import select_anchors
from textinfer.llm.tables import (
    Columns,
    select_id_and_text,
    salted_join,
    shuffle_hash_join,
    materialize_result,
    map_slices,
    scratch_space,
)
from textinfer.llm.words import (
    WordSpans,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from textinfer.models.batches import to_list_array, list_sizes
from textinfer.partitioning import repartition_if_small

DEDUP_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint, text string,
    spans array<struct<first: int, end: int>>"""

_ANCHORS_SCHEMA = (
    f"{repeats.REPEAT_KEY_SCHEMA}, doc_id bigint, first int, n_windows int"
)
_PASSAGES_SCHEMA = "doc_id bigint, first int, end int, text string"
_WINDOWS_SCHEMA = "high bigint, low bigint, salt int, doc_id bigint, first int"


def _extract_anchors(
    batch: pa.RecordBatch, window: int, memory: repeats.RepeatedKeyCache
) -> Columns:
    """Return one row per run of consecutive windows that share an anchor."""
    words = WordSpans.of(batch["text"])
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    anchors, keys = (
        select_anchors(words.hashes(), window) if len(starts) else (starts, starts)
    )
    run_starts = find_run_starts(anchors[starts], starts - np.arange(len(starts)))
    first_words = starts[run_starts]
    text_indices = words.text_of(first_words)
    return [
        *memory.salted(keys[anchors[first_words]], batch),
        batch["doc_id"].take(text_indices),
        first_words - words.bounds[text_indices],
        np.diff(run_starts, append=len(starts)),
    ]


def _get_word_ranges(spans: pa.ListArray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each span's text index, first word and length, clipped to its text's limit."""
    text_indices = np.repeat(np.arange(len(spans)), list_sizes(spans))
    first, end = (field.to_numpy() for field in spans.flatten().flatten())
    lengths = np.minimum(end, limits[text_indices]) - first
    return text_indices[lengths > 0], first[lengths > 0], lengths[lengths > 0]


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words.cast(pa.binary()), counts), b" ").view(
        pa.string()
    )


def _extract_candidate_passages(batch: pa.RecordBatch, window: int) -> Columns:
    """Return one row per run of candidate windows, with the text those windows cover."""
    words = WordSpans.of(batch["text"])
    text_indices, first, n_windows = _get_word_ranges(
        batch["spans"], words.counts - window + 1
    )
    lengths = n_windows + window - 1
    passage_words = words.to_arrow().take(
        concat_ranges(words.bounds[text_indices] + first, lengths)
    )
    return [
        batch["doc_id"].take(text_indices),
        first,
        first + lengths,
        _join_words(passage_words, lengths),
    ]


def _fingerprint_windows(
    batch: pa.RecordBatch, window: int, memory: repeats.RepeatedKeyCache
) -> Columns:
    """Return one hashed row per window, salting those with an earlier occurrence in the task."""
    words = WordSpans.of(batch["text"])
    counts = words.counts - window + 1
    starts = concat_ranges(words.bounds[:-1], counts)
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[starts + window - 1].tolist()
    )
    digests = [
        xxhash.xxh3_128_digest(words.data[start:end]) for start, end in byte_ranges
    ]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    positions = concat_ranges(batch["first"].to_numpy(), counts)
    rows = {
        "key": pa.array(digests, pa.binary(16)),
        "doc_id": doc_ids,
        "first": positions,
    }
    _, earliest = memory.first_occurrences(pa.record_batch(rows))
    is_duplicate = (doc_ids > earliest["doc_id"].to_numpy()) | (
        positions > earliest["first"].to_numpy()
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    return [
        high,
        low,
        is_duplicate * repeats.compute_slice_salt(batch),
        doc_ids,
        positions,
    ]


def _remove_spans_from_slice(batch: pa.RecordBatch) -> Columns:
    words = WordSpans.of(batch["text"])
    keep_mask = np.ones(len(words), bool)
    text_indices, first, lengths = _get_word_ranges(batch["spans"], words.counts)
    keep_mask[concat_ranges(words.bounds[text_indices] + first, lengths)] = False
    n_kept = np.diff(sizes_to_offsets(keep_mask)[words.bounds])
    deduped_texts = _join_words(words.to_arrow().filter(keep_mask), n_kept)
    return [
        batch["doc_id"],
        words.counts,
        words.counts - n_kept,
        deduped_texts,
        batch["spans"],
    ]


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``first:end`` ranges and return ``doc_id, spans``."""
    over_clause = "OVER (PARTITION BY doc_id ORDER BY first)"
    boundaries = ranges.selectExpr(
        "doc_id",
        f"if(lag(end) {over_clause} >= first, NULL, first) AS first",
        f"if(lead(first) {over_clause} <= end, NULL, end) AS end",
    ).filter("first IS NOT NULL OR end IS NOT NULL")
    agg_exprs = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("first", "end")
    )
    return (
        boundaries.groupBy("doc_id")
        .agg(*agg_exprs)
        .selectExpr("doc_id", "arrays_zip(first, end) spans")
    )


def _verify_candidate_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, first, end`` of duplicate passages and of duplicate windows in the rest."""
    earliest = passages.groupBy("digest").agg(
        F.min(F.struct("doc_id", "first")).alias("earliest")
    )
    joined = salted_join(passages, earliest, "digest")
    is_duplicate = F.struct("doc_id", "first") > F.col("earliest")
    distinct = repeats.sort_deterministically(
        joined.filter(~is_duplicate).select("doc_id", "first", "text")
    )
    fingerprint = partial(
        _fingerprint_windows, window=window, memory=repeats.RepeatedKeyCache()
    )
    windows = map_slices(distinct, fingerprint, _WINDOWS_SCHEMA).selectExpr(
        "*",
        f"first + {window} AS end",
        "rank() OVER (PARTITION BY high, low, salt ORDER BY doc_id, first) AS occurrence",
    )
    duplicate_windows = windows.filter("salt != 0 OR occurrence > 1").select(
        "doc_id", "first", "end"
    )
    return duplicate_windows.union(
        joined.filter(is_duplicate).select(duplicate_windows.columns)
    )


def find_repeated_spans(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 20
) -> DataFrame:
    """Return ``doc_id, spans`` for documents with a duplicate sequence of ``window`` words.

    A window is a duplicate if the same words occur in a document with a smaller id, or start
    earlier in the same document (overlaps included). Spans are zero-based, half-open word ranges.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs, key, text)
    with scratch_space(docs.sparkSession) as workspace:
        extract_anchors = partial(
            _extract_anchors, window=window, memory=repeats.RepeatedKeyCache()
        )
        anchors = map_slices(
            repeats.sort_deterministically(repartition_if_small(texts)),
            extract_anchors,
            _ANCHORS_SCHEMA,
        )
        repeated_anchors = repeats.filter_repeated_keys(anchors).withColumn(
            "end", F.expr("first + n_windows")
        )
        candidates = shuffle_hash_join(
            texts, workspace.store(_merge_spans(repeated_anchors)), "doc_id", "inner"
        )
        passages = map_slices(
            candidates,
            partial(_extract_candidate_passages, window=window),
            _PASSAGES_SCHEMA,
        )
        passages = workspace.store(
            passages.withColumn("digest", F.expr(digest("text")))
        )
        return materialize_result(
            _merge_spans(_verify_candidate_passages(passages, window)), "repeated-spans"
        )


def remove_repeated_spans(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 20
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, returning ``DEDUP_RESULT_SCHEMA`` rows.

    Texts are split on ASCII whitespace with case preserved, and the remaining words are joined with
    single spaces. Duplicates are detected in the original input, not in the text left after
    removal. Texts may be of any length, and a null text is returned as an empty string. Rows with a
    null id are dropped. Rows that share an id are treated as one document: they do not count as
    duplicates of each other, and the same spans are removed from each.
    """
    spans = find_repeated_spans(docs, key=key, text=text, window=window)
    docs_with_spans = shuffle_hash_join(
        select_id_and_text(docs, key, text), spans, "doc_id", "left"
    )
    docs_with_spans = docs_with_spans.withColumn(
        "spans", F.expr("coalesce(spans, array())")
    )
    return map_slices(docs_with_spans, _remove_spans_from_slice, DEDUP_RESULT_SCHEMA)
