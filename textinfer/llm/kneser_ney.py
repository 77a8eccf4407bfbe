"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per language.

N-gram counting and weight estimation run in Spark. Tasks store the weights in arrays sorted by
n-gram hash and score texts in batches.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.llm.tables import Columns, map_slices
from textinfer.llm.words import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    combine_hashes,
    concat_ranges,
)

# Unigrams back off to a uniform distribution over all code points.
NUM_CODE_POINTS = 0x110000

_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\x00\t\n\v\f\r", b"000000000      ")


def normalize_text(text: bytes) -> str:
    """Lowercase the text, mapping ASCII digits to 0 and ASCII whitespace and NUL to a space."""
    return text.translate(_NORMALIZATION_TABLE).decode(errors="replace").lower()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class CharacterNgrams(NamedTuple):
    """The n-gram ending at each character of a text batch, encoded as a row index into ``distinct``."""

    distinct: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        normalized = [normalize_text(text or b"") for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in normalized], np.int64)
        code_points = _to_code_points((" " * (order - 1)).join(["", *normalized]))
        hashes = np.zeros(len(code_points) - order + 1, np.uint64)
        for offset in range(order):
            hashes *= GOLDEN_GAMMA
            hashes ^= code_points[offset : offset + len(hashes)]
        starts = concat_ranges(sizes_to_offsets(lengths + order - 1)[:-1], lengths)
        encoded = pa.array(hashes[starts]).dictionary_encode()
        rows = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[rows] = starts
        return cls(
            code_points[distinct_starts[:, None] + np.arange(order)], rows, lengths
        )


def count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count character n-grams in a table of ``lang`` and ``text``, returning ``lang, gram, count``."""

    def count_slice(batch: pa.RecordBatch) -> Columns:
        ngrams = CharacterNgrams.of(batch["text"], order)
        labels = batch["lang"].dictionary_encode()
        language_ids = np.repeat(
            labels.indices.to_numpy().astype(np.int64), ngrams.lengths
        )
        packed_keys, counts = np.unique(
            language_ids << 32 | ngrams.rows, return_counts=True
        )
        ngram_strings = ngrams.distinct.view(f"<U{order}").ravel()
        return [
            labels.dictionary.take(packed_keys >> 32),
            ngram_strings[packed_keys & 0xFFFFFFFF].tolist(),
            counts,
        ]

    partial_counts = map_slices(
        labelled, count_slice, "lang string, gram string, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def estimate_weights(counts: DataFrame) -> DataFrame:
    """Estimate ``lang, gram, share, backoff`` for every n-gram order from the highest-order counts.

    The probability of an n-gram's last character is ``share`` plus ``backoff`` times its probability
    at the next lower order. Lower orders use continuation counts (distinct preceding characters).
    """
    suffixes = "transform(sequence(1, length(gram)), i -> substr(gram, i))"
    continuation_counts = (
        counts.selectExpr("lang", f"explode({suffixes}) AS gram")
        .filter("length(gram) > 1")
        .distinct()
        .groupBy("lang", F.expr("substr(gram, 2) AS gram"))
        .count()
    )
    ngrams = counts.unionByName(continuation_counts).withColumn(
        "size", F.length("gram")
    )
    order_window = "OVER (PARTITION BY lang, size)"
    context_window = "OVER (PARTITION BY lang, size, left(gram, size - 1))"
    n1, n2 = (f"greatest(count_if(count = {n}) {order_window}, 1)" for n in (1, 2))
    return ngrams.withColumn(
        "discount", F.expr(f"{n1} / ({n1} + 2 * {n2})")
    ).selectExpr(
        "lang",
        "gram",
        f"(count - discount) / sum(count) {context_window} AS share",
        f"discount * count(*) {context_window} / sum(count) {context_window} AS backoff",
    )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = combine_hashes(hashes, code_points)
    return hashes


class _SortedLookup(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: pa.ChunkedArray) -> Self:
        keys, first_indices = np.unique(_hash_rows(ngrams), return_index=True)
        return cls(keys, values.to_numpy()[first_indices].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """Discounted probabilities (``shares``) and backoff weights, keyed by language and n-gram size."""

    order: int
    languages: list[str]
    shares: dict[tuple[str, int], _SortedLookup]
    backoffs: dict[tuple[str, int], _SortedLookup]

    @classmethod
    def of(cls, weights: pa.Table) -> Self:
        """Build the lookup tables from the output of ``estimate_weights``."""
        sizes = pc.utf8_length(weights["gram"])
        order = pc.max(sizes).as_py() or 1
        languages = sorted(weights["lang"].unique().to_pylist())
        shares, backoffs = {}, {}
        for size in range(1, order + 1):
            order_weights = weights.filter(pc.equal(sizes, size))
            for language in languages:
                language_weights = order_weights.filter(
                    pc.equal(order_weights["lang"], language)
                )
                ngrams = _to_code_points(
                    "".join(language_weights["gram"].to_pylist())
                ).reshape(-1, size)
                shares[language, size] = _SortedLookup.of(
                    ngrams, language_weights["share"]
                )
                backoffs[language, size] = _SortedLookup.of(
                    ngrams[:, :-1], language_weights["backoff"]
                )
        return cls(order, languages, shares, backoffs)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context, per language."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / NUM_CODE_POINTS)
        for size in range(1, self.order + 1):
            suffixes, suffix_indices = np.unique(
                _hash_rows(ngrams[:, -size:]), return_inverse=True
            )
            contexts, context_indices = np.unique(
                _hash_rows(ngrams[:, -size:-1]), return_inverse=True
            )
            for language, language_probs in zip(self.languages, probs):
                language_probs *= self.backoffs[language, size].get(contexts, 1.0)[
                    context_indices
                ]
                language_probs += self.shares[language, size].get(suffixes, 0.0)[
                    suffix_indices
                ]
        return probs

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's negative log-likelihood in bits per language, and its character count."""
        ngrams = CharacterNgrams.of(texts, self.order)
        non_empty = np.flatnonzero(ngrams.lengths)
        starts = sizes_to_offsets(ngrams.lengths)[non_empty]
        total_bits = np.zeros((len(texts), len(self.languages)))
        for language_index, ngram_bits in enumerate(
            -np.log2(self.probabilities(ngrams.distinct))
        ):
            total_bits[non_empty, language_index] = np.add.reduceat(
                ngram_bits.take(ngrams.rows), starts
            )
        return total_bits, ngrams.lengths
