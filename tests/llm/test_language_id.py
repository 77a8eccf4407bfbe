import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import table
from tests.llm.corpus import documents
from textinfer.llm import kneser_ney, queries
from textinfer.llm.kneser_ney import NUM_CODE_POINTS, CharacterModels
from textinfer.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu"],
    "el": ["el", "ast", "ön", "ri"],
    "zh": ["жи", "ло"],
}


def generate_language_text(language: str, seed: int, num_words: int = 40) -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def reference_probability(counts_by_order: list[Counter], ngram: str) -> float:
    if not ngram:
        return 1 / NUM_CODE_POINTS
    counts = counts_by_order[len(ngram)]
    lower_order_prob = reference_probability(counts_by_order, ngram[1:])
    n1, n2 = (max(list(counts.values()).count(frequency), 1) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not (
        context_counts := [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
    ):
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_character_models_match_interpolated_kneser_ney(spark):
    texts = ["abracadabra é", "a cab", "barbara"]
    counts = kneser_ney.count_ngrams(
        table(spark, [("x", text) for text in texts], LABELLED_SCHEMA), 3
    )
    models = CharacterModels.of(kneser_ney.estimate_weights(counts).toArrow())
    counts_by_order = [
        Counter(f"  {text}"[i : i + 3] for text in texts for i in range(len(text)))
    ]
    while len(counts_by_order) < 4:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    padded_text = "  cabra 🙂é"
    expected = -sum(
        math.log2(reference_probability(counts_by_order, padded_text[i : i + 3]))
        for i in range(8)
    )
    bits, lengths = models.bits(pa.array(["CABRA\t🙂É".encode(), None]))
    assert (bits[:, 0].tolist(), lengths.tolist()) == (
        pytest.approx([expected, 0]),
        [8, 0],
    )

    alphabet = [*sorted(set("".join(texts))), "?"]
    *seen_probs, unseen_prob = models.probabilities(
        np.array([[97, 98, ord(c)] for c in alphabet])
    )[0]
    assert sum(seen_probs) + unseen_prob * (
        NUM_CODE_POINTS - len(seen_probs)
    ) == pytest.approx(1)


def test_saved_model_identifies_known_languages_and_rejects_unknown(spark, tmp_path):
    rows = [
        (language, generate_language_text(language, seed))
        for language in ("ka", "el")
        for seed in range(200)
    ]
    rows += [
        (None, generate_language_text("zh", 0)),
        ("ka", None),
        ("ka", ""),
        rows[0],
        ("rare", "qq " * 9000),
    ]
    fitted_model = fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), chars_per_language=20_000
    )
    fitted_model.save(str(tmp_path))
    cases = [
        (generate_language_text("ka", 999), "ka", False),
        (generate_language_text("el", 999, 1).upper(), "el", False),
        (
            generate_language_text("ka", 1, 300)
            + generate_language_text("el", 1, 150_000),
            "el",
            False,
        ),
        ("qq", "rare", False),
        *((text, "und", True) for text in (None, "", " 12 ½ _ 🙂")),
    ]
    texts = [*(text for text, _, _ in cases), generate_language_text("zh", 1)]
    model = LanguageModel.load(spark, str(tmp_path))
    result_df = identify_language(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    *case_rows, unknown_language_row = result_df.select("language.*").collect()
    assert [(row.lang, row.rejected) for row in case_rows] == [
        case[1:] for case in cases
    ]
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
        for row in case_rows
    )
    assert unknown_language_row.rejected


def test_model_fitted_without_labels_rejects_only_texts_without_letters(spark):
    model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    result_df = identify_language(
        documents(spark, [(1, "text"), (None, "1")]), model
    ).orderBy("doc_id")
    predictions = result_df.select("language.lang", "language.rejected").collect()
    assert predictions == [("und", True), ("und", False)]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    result_df = queries.document_languages(spark, medium_dir)
    rows = result_df.join(
        queries.read(spark, medium_dir).select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.95
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02
