"""Reports on the prediction log of past summarization runs. Duplicate log rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs
from textinfer.functions.text import digest, extract_output, word_count
from textinfer.operators.revisions import get_current_articles
from textinfer.operators.rows import deduplicate_by_key
from textinfer.operators.summary_quality import (
    OVERLAP_METRICS,
    mean_overlap_exprs,
    with_overlap_metrics,
    with_unsupported_terms,
)
from textinfer.partitioning import lookup_join

RUN_SETTINGS = ("hf_model_name", "min_length", "max_length", "truncation", "do_sample")


def _with_summary(log: DataFrame) -> DataFrame:
    return log.withColumn("generated_summary", F.expr(extract_output("response"))).drop(
        "response"
    )


def read_predictions(log: DataFrame) -> DataFrame:
    """Return deduplicated predictions, with the response text as ``generated_summary``."""
    return deduplicate_by_key(_with_summary(log), "prediction_id")


def _replace_with_digest(df: DataFrame, column: str) -> DataFrame:
    """Replace a long text column with its digest to reduce shuffle size."""
    return df.withColumn(column, F.expr(digest(column)))


def with_run_settings(
    predictions: DataFrame, runs: DataFrame, how: str = "left"
) -> DataFrame:
    """Append the settings of each prediction's run."""
    settings_df = runs.select("run_id", *RUN_SETTINGS)
    return lookup_join(predictions, settings_df, "run_id", "prediction_id", how)


def build_length_report(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's failed predictions and summaries outside its configured length limits."""
    length_counts_df = (
        read_predictions(log)
        .groupBy("run_id", F.expr(f"{word_count('generated_summary')} AS words"))
        .count()
    )

    def count_where(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    return (
        runs.join(length_counts_df, "run_id", "left")
        .groupBy("run_id", "min_length", "max_length")
        .agg(
            *parse_exprs(
                "coalesce(sum(count), 0) AS predictions",
                f"{count_where('words IS NULL')} AS failed",
                f"nvl2(min_length, {count_where('words < min_length')}, NULL) AS too_short",
                f"nvl2(max_length, {count_where('words > max_length')}, NULL) AS too_long",
                f"try_divide(sum(count * words), {count_where('words IS NOT NULL')}) AS mean_words",
                "max(words) AS most_words",
            )
        )
        .drop("min_length", "max_length")
    )


def score_predictions(log: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute overlap metrics between each logged summary and its article's reference summary."""
    predictions_df = read_predictions(
        log.filter(f"{extract_output('response')} IS NOT NULL")
    )
    references_df = articles.filter("summary IS NOT NULL").selectExpr(
        "id AS article_id", "summary"
    )
    joined_df = lookup_join(
        predictions_df, references_df, "article_id", "prediction_id"
    )
    return with_overlap_metrics(joined_df).select(
        "prediction_id", "run_id", "article_id", *OVERLAP_METRICS
    )


def rank_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank runs using the output of ``score_predictions``, weighting every article equally.

    The unpartitioned ranking window processes one row per registered run, regardless of log size.
    """
    return (
        scores.groupBy("run_id", "article_id")
        .agg(*parse_exprs(*mean_overlap_exprs()))
        .groupBy("run_id")
        .agg(*parse_exprs("count(*) AS articles", *mean_overlap_exprs()))
        .join(runs, "run_id")
        .selectExpr(
            "run_id",
            *RUN_SETTINGS,
            "articles",
            *OVERLAP_METRICS,
            "rank() OVER (ORDER BY round(lcs_f1, 6) DESC) AS place",
        )
    )


def variation_by_settings(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Report how often the same input and prompt produced different summaries, by run settings."""
    valid_df = log.filter(
        f"input_text IS NOT NULL AND {extract_output('response')} IS NOT NULL"
    )
    predictions_df = read_predictions(_replace_with_digest(valid_df, "input_text"))
    return (
        with_run_settings(predictions_df, runs.dropna(subset=RUN_SETTINGS), "inner")
        .groupBy(*RUN_SETTINGS, "input_text", F.expr("coalesce(prompt, '')"))
        .agg(
            *parse_exprs(
                "count(*) AS calls", "count(DISTINCT generated_summary) AS variants"
            )
        )
        .groupBy(*RUN_SETTINGS)
        .agg(
            *parse_exprs(
                "count(*) AS cases",
                "count_if(calls > 1) AS repeated_cases",
                "count_if(variants > 1) AS varying_cases",
                "max(variants) AS most_variants",
            )
        )
        .selectExpr("*", "try_divide(varying_cases, repeated_cases) AS varying_share")
    )


def find_unsupported_terms(log: DataFrame) -> DataFrame:
    """Return the terms in each summary that do not appear in its input text.

    Deduplication runs last so that the long input texts are never shuffled.
    """
    valid_df = _with_summary(log).filter(
        "input_text IS NOT NULL AND generated_summary IS NOT NULL"
    )
    terms_df = with_unsupported_terms(valid_df).select(
        "prediction_id", "run_id", "summary_terms", "unsupported", "unsupported_share"
    )
    return deduplicate_by_key(terms_df, "prediction_id")


def find_pending_articles(
    articles: DataFrame, updates: DataFrame, log: DataFrame
) -> DataFrame:
    """Return current articles with no non-empty summary logged for their latest text, and why."""
    current_df = get_current_articles(
        _replace_with_digest(articles, "document"),
        _replace_with_digest(updates, "document"),
    ).filter("document IS NOT NULL")
    attempts_df = read_predictions(_replace_with_digest(log, "input_text")).selectExpr(
        "article_id AS id",
        "input_text AS document",
        "1L AS attempts",
        "generated_summary != '' AS succeeded",
    )
    # Union and aggregate instead of joining, since frequently retried articles would skew a join.
    return (
        current_df.selectExpr("*", "true AS is_current")
        .unionByName(attempts_df, allowMissingColumns=True)
        .groupBy("id", "document")
        .agg(
            *parse_exprs(
                "max(update_id) AS update_id",
                "count(attempts) AS attempts",
                "any(is_current) IS TRUE AS is_current",
                "any(succeeded) IS TRUE AS succeeded",
            )
        )
        .groupBy("id")
        .agg(
            *parse_exprs(
                "max(update_id) AS update_id",
                "sum(attempts) AS attempts",
                """CASE WHEN sum(attempts) = 0 THEN 'never'
                        WHEN any(succeeded) THEN 'stale'
                        ELSE 'failed' END AS reason""",
                "any(is_current AND NOT succeeded) AS waiting",
            )
        )
        .filter("waiting")
        .drop("waiting")
    )
