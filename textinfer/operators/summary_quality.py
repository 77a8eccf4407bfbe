"""Evaluate generated summaries against reference summaries and their source text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.overlap import bigram_f1, f1, unigram_f1
from textinfer.functions.sql import parse_exprs, struct_array_literal
from textinfer.functions.text import extract_terms, truncate_input, word_count, words
from textinfer.models.batches import batch_udf
from textinfer.models.generation import INPUT_WINDOW
from textinfer.models.summarizer import EXTRACTIVE_SUMMARIZER, Summarizer
from textinfer.models.topic_model import TopicModel
from textinfer.operators.inference import summarize
from textinfer.operators.rows import with_result

OVERLAP_METRICS = ("unigram_f1", "bigram_f1", "lcs_f1")


def _lcs_length(left: list[str], right: list[str]) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel method (2004)."""
    shorter, longer = sorted((left, right), key=len)
    position_masks: dict[str, int] = {}
    for position, term in enumerate(shorter):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = all_ones = (1 << len(shorter)) - 1
    for term in longer:
        if matches := row & position_masks.get(term, 0):
            row = ((row + matches) | (row - matches)) & all_ones
    return len(shorter) - row.bit_count()


def _common_subsequences(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    pairs = zip(
        lefts.fill_null("").to_numpy(False), rights.fill_null("").to_numpy(False)
    )
    return pa.array([_lcs_length(a.split(), b.split()) for a, b in pairs], pa.int32())


def with_overlap_metrics(
    df: DataFrame,
    candidate_col: str = "generated_summary",
    reference_col: str = "summary",
) -> DataFrame:
    """Add unigram, bigram and longest common subsequence (LCS) F1 scores."""
    lcs_udf = batch_udf(_common_subsequences, "int")
    return (
        df.selectExpr(
            "*",
            f"{extract_terms(candidate_col)} AS _ours",
            f"{extract_terms(reference_col)} AS _theirs",
        )
        .withColumn(
            "_lcs", lcs_udf(F.array_join("_ours", " "), F.array_join("_theirs", " "))
        )
        .selectExpr(
            "* EXCEPT (_ours, _theirs, _lcs)",
            f"{unigram_f1('_ours', '_theirs')} AS unigram_f1",
            f"{bigram_f1('_ours', '_theirs')} AS bigram_f1",
            f"{f1('_lcs', 'array_size(_ours)', 'array_size(_theirs)')} AS lcs_f1",
        )
    )


def with_unigram_overlap(summaries_df: DataFrame) -> DataFrame:
    """Add the reference summary's term count and its ``unigram_f1`` with the generated summary."""
    return summaries_df.selectExpr(
        "*", f"{extract_terms('summary')} AS _theirs"
    ).selectExpr(
        "* EXCEPT (_theirs)",
        "array_size(_theirs) AS reference_terms",
        f"{unigram_f1(extract_terms('generated_summary'), '_theirs')} AS unigram_f1",
    )


def mean_overlap_exprs() -> list[str]:
    """Return SQL aggregates that average each overlap metric, aliased to the metric's name."""
    return [f"avg({metric}) AS {metric}" for metric in OVERLAP_METRICS]


def compare_with_lead_baseline(
    articles_df: DataFrame, model: Summarizer = EXTRACTIVE_SUMMARIZER
) -> DataFrame:
    """Compare a summarizer with the lead baseline (each article's first words), per split."""
    lead_expr = truncate_input("document", model.settings.max_length)
    methods_expr = struct_array_literal(
        [
            {"method": "'extractive'", "candidate": "generated_summary"},
            {"method": "'lead'", "candidate": lead_expr},
        ]
    )
    non_null_df = articles_df.filter("document IS NOT NULL AND summary IS NOT NULL")
    candidates_df = summarize(non_null_df, "document", model, "id").selectExpr(
        "corpus_version", "split", "summary", f"inline({methods_expr})"
    )
    mean_words_expr = f"avg({word_count('candidate')}) AS mean_words"
    return (
        with_overlap_metrics(candidates_df, "candidate")
        .groupBy("corpus_version", "split", "method")
        .agg(
            *parse_exprs("count(*) AS articles", mean_words_expr, *mean_overlap_exprs())
        )
    )


def tag_summaries(summaries_df: DataFrame, model: TopicModel) -> DataFrame:
    """Add the generated summary's scores and ``topic``, and the reference's ``editor_topic``."""
    predictions = F.struct(
        model.predict("generated_summary").alias("ours"),
        model.predict("summary").alias("theirs"),
    )
    return with_result(summaries_df, "_scores", predictions).selectExpr(
        "* EXCEPT (_scores)",
        "_scores.ours.*",
        f"{model.classes.top_topic('_scores.ours')} AS topic",
        f"{model.classes.top_topic('_scores.theirs')} AS editor_topic",
    )


def measure_truncation_loss(
    articles_df: DataFrame, window: int = INPUT_WINDOW
) -> DataFrame:
    """Count, per split, the words lost to truncation and the reference terms found only there."""
    head_terms = extract_terms(f"array_join(slice(words, 1, {window}), ' ')")
    tail_terms = extract_terms(
        f"array_join(slice(words, {window + 1}, array_size(words)), ' ')"
    )
    lost_term_count = f"array_size(array_intersect({tail_terms}, array_except({extract_terms('summary')}, {head_terms})))"
    return (
        articles_df.filter("document IS NOT NULL")
        .selectExpr(
            "corpus_version", "split", "summary", f"{words('document')} AS words"
        )
        .selectExpr(
            "corpus_version",
            "split",
            "array_size(words) AS size",
            f"if(array_size(words) > {window} AND summary IS NOT NULL, {lost_term_count}, 0) AS lost",
        )
        .groupBy("corpus_version", "split")
        .agg(
            *parse_exprs(
                "count(*) AS documents",
                f"count_if(size > {window}) AS truncated",
                "sum(size) AS total_words",
                f"sum(greatest(size - {window}, 0)) AS dropped_words",
                "sum(lost) AS lost_terms",
                "count_if(lost > 0) AS harmed",
            )
        )
    )


def with_unsupported_terms(
    df: DataFrame,
    summary_col: str = "generated_summary",
    source_col: str = "input_text",
) -> DataFrame:
    """Add the distinct summary terms absent from the full source text, and their share."""
    return (
        df.selectExpr("*", f"array_distinct({extract_terms(summary_col)}) AS _terms")
        .selectExpr(
            "* EXCEPT (_terms)",
            "array_size(_terms) AS summary_terms",
            f"sort_array(array_except(_terms, {extract_terms(source_col)})) AS unsupported",
        )
        .selectExpr(
            "*",
            "try_divide(array_size(unsupported), summary_terms) AS unsupported_share",
        )
    )
