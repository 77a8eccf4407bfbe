"""Language identification by selecting the character model with the lowest cross-entropy."""

import math
import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs
from textinfer.llm import kneser_ney
from textinfer.llm.kneser_ney import CharacterModels
from textinfer.llm.tables import (
    Columns,
    Workspace,
    add_struct_column,
    column,
    materialize_result,
    scratch_space,
)
from textinfer.models.sharing import share_table
from textinfer.partitioning import repartition_if_small

LANGUAGE_ID_SCHEMA = (
    "lang string, score double, cross_entropy double, n_chars bigint, rejected boolean"
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
CALIBRATION_FRACTION = 0.2

# Cross-entropy is noisier for short texts: at this length its variance is twice that of a long text.
NOISY_CHARS = 100
# Minimum rejection margin in bits per character, even if the calibration texts have low variance.
MIN_MARGIN_BITS = 0.5
# For languages without calibration data, require about half the cross-entropy of a uniform model.
DEFAULT_LIMITS = {
    "typical": math.log2(kneser_ney.NUM_CODE_POINTS) / 2,
    "margin": MIN_MARGIN_BITS,
}

_EMPTY_LIMITS = pa.schema(
    {"lang": "string", "typical": "double", "margin": "double"}
).empty_table()
_LETTER_CANDIDATE = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """Kneser-Ney ``weights`` and per-language rejection ``limits`` (at most ``MAX_LANGUAGES`` rows)."""

    weights: DataFrame
    limits: DataFrame

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        self.limits.write.parquet(f"{path}/limits")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/weights"), spark.read.parquet(f"{path}/limits")
        )


def _has_letter(text: bytes | None) -> bool:
    candidates = _LETTER_CANDIDATE.finditer((text or b"").decode(errors="replace"))
    return any(match[0].isalpha() for match in candidates)


def _identify_slice(
    texts: pa.Array, models: CharacterModels, limits: dict[str, dict]
) -> Columns:
    has_letter = np.array([_has_letter(text) for text in texts.to_pylist()])
    bits, lengths = models.bits(texts)
    if not models.languages:
        n_texts = len(texts)
        return [
            [UNDETERMINED] * n_texts,
            [0.0] * n_texts,
            [None] * n_texts,
            lengths,
            ~has_letter,
        ]
    best_indices = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    n_chars = np.maximum(lengths, 1)
    cross_entropy = min_bits / n_chars
    typical, margin = (
        np.array(
            [
                limits.get(language, DEFAULT_LIMITS)[field]
                for language in models.languages
            ]
        )
        for field in ("typical", "margin")
    )
    thresholds = typical[best_indices] + margin[best_indices] * np.sqrt(
        1 + NOISY_CHARS / n_chars
    )
    return [
        [
            models.languages[i] if is_valid else UNDETERMINED
            for i, is_valid in zip(best_indices, has_letter)
        ],
        has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        pa.array(cross_entropy, mask=~has_letter),
        lengths,
        ~has_letter | (cross_entropy > thresholds),
    ]


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a ``LANGUAGE_ID_SCHEMA`` struct column with the predicted language of each full text.

    ``lang`` is the language with the lowest ``cross_entropy``, in bits per character, with ties
    broken by name. ``score`` is its probability normalized over the model's languages. A text is
    ``rejected`` if its cross-entropy exceeds that language's calibrated threshold.

    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. A model with
    no languages labels every text ``und`` but rejects only those texts. Each row is classified
    independently, and an existing ``output`` column is replaced.
    """
    shared_models = share_table(model.weights, CharacterModels.of)
    limits = {row.lang: row.asDict() for row in model.limits.collect()}

    def predict_language(texts: pa.Array) -> Columns:
        return _identify_slice(texts, shared_models.value, limits)

    return add_struct_column(docs, text, output, predict_language, LANGUAGE_ID_SCHEMA)


def _sample_training_texts(labelled: DataFrame, chars_per_language: int) -> DataFrame:
    """Sample distinct full texts by hash, flagging a calibration holdout as ``set_aside``.

    Every language retains at least one training text.
    """
    sample_key = "pmod(xxhash64(text), 1L << 53) / (1L << 53)"
    cutoff = f"greatest(least({chars_per_language} / sum(length(text)), 1), min({sample_key}))"
    bounds = labelled.groupBy("lang").agg(
        *parse_exprs(f"min({sample_key}) AS low", f"{cutoff} AS high")
    )
    bounds_table = bounds.limit(MAX_LANGUAGES + 1).toArrow()
    if len(bounds_table) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    holdout_expr = (
        f"{sample_key} > high - {CALIBRATION_FRACTION} * (high - low) AS set_aside"
    )
    with_bounds = labelled.join(
        F.broadcast(labelled.sparkSession.createDataFrame(bounds_table)), "lang"
    )
    return (
        with_bounds.filter(f"{sample_key} <= high")
        .selectExpr("lang", "text", holdout_expr)
        .distinct()
    )


def _calibrate(
    workspace: Workspace, weights: DataFrame, holdout: DataFrame, rejection_rate: float
) -> DataFrame:
    """Compute each language's median cross-entropy and the margin for the target ``rejection_rate``."""
    uncalibrated = LanguageModel(
        weights, holdout.sparkSession.createDataFrame(_EMPTY_LIMITS)
    )
    correct_predictions = identify_language(holdout, uncalibrated).filter(
        "language.lang = lang AND language.cross_entropy IS NOT NULL"
    )
    scores = workspace.store(
        correct_predictions.select("lang", "language.cross_entropy", "language.n_chars")
    )
    medians = scores.groupBy("lang").agg(F.median("cross_entropy").alias("typical"))
    scaled_residual = f"(cross_entropy - typical) / sqrt(1 + {NOISY_CHARS} / n_chars)"
    margin_expr = f"greatest(percentile({scaled_residual}, {1 - rejection_rate}), {MIN_MARGIN_BITS}) AS margin"
    return (
        scores.join(F.broadcast(medians), "lang")
        .groupBy("lang", "typical")
        .agg(F.expr(margin_expr))
    )


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    order: int = 4,
    chars_per_language: int = 20_000_000,
    false_rejections: float = 0.001,
) -> LanguageModel:
    """Fit a character ``order``-gram model per label on about ``chars_per_language`` characters.

    A fifth of the sample is held out to calibrate the rejection thresholds, targeting a rejection
    rate of at most ``false_rejections`` on the holdout. Rows with a null label or a null or empty
    text are ignored, and texts are deduplicated. With no valid rows, the model has no languages.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    labelled = docs.select(
        column(label).cast("string").alias("lang"),
        column(text).cast("string").alias("text"),
    ).filter("lang IS NOT NULL AND text != ''")
    with scratch_space(docs.sparkSession) as workspace:
        sample = workspace.store(_sample_training_texts(labelled, chars_per_language))
        counts = workspace.store(
            kneser_ney.count_ngrams(
                repartition_if_small(sample.filter("NOT set_aside")), order
            )
        )
        weights = materialize_result(
            kneser_ney.estimate_weights(counts), "language-weights"
        )
        limits = _calibrate(
            workspace, weights, sample.filter("set_aside"), false_rejections
        )
        return LanguageModel(weights, materialize_result(limits, "language-limits"))
