"""Queries that analyze the prediction log of past summarization runs."""

from pyspark.sql import DataFrame, SparkSession

from textinfer.operators import run_reports
from textinfer.plans.inputs import QueryInputs


def flatten_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged summary with its input, prompt and run settings."""
    inputs = QueryInputs(spark, data_dir)
    predictions_df = run_reports.read_predictions(inputs.table("prediction_log"))
    return run_reports.with_run_settings(
        predictions_df, inputs.table("inference_runs")
    ).selectExpr(
        "prediction_id",
        "run_id",
        "article_id",
        "input_text",
        "prompt",
        "generated_summary",
        "generated_summary IS NULL AS failed",
        *run_reports.RUN_SETTINGS,
    )


def run_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's failed predictions and summaries outside its length limits."""
    inputs = QueryInputs(spark, data_dir)
    return run_reports.build_length_report(
        inputs.table("prediction_log"), inputs.table("inference_runs")
    )


def _scored_predictions(inputs: QueryInputs) -> DataFrame:
    return run_reports.score_predictions(
        inputs.table("prediction_log"), inputs.table("articles")
    )


def logged_summary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap metrics between each logged summary and its reference summary."""
    return _scored_predictions(QueryInputs(spark, data_dir)).drop("article_id")


def rank_runs_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by overlap with the reference summaries, to choose which model to promote."""
    inputs = QueryInputs(spark, data_dir)
    return run_reports.rank_runs(
        _scored_predictions(inputs), inputs.table("inference_runs")
    )


def sampling_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the same input produced different summaries, grouped by run settings."""
    inputs = QueryInputs(spark, data_dir)
    log_df = inputs.table("prediction_log")
    runs_df = inputs.table("inference_runs")
    return run_reports.variation_by_settings(log_df, runs_df)


def unsupported_summary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words in each logged summary that do not appear in its input text."""
    return run_reports.find_unsupported_terms(
        QueryInputs(spark, data_dir).rows("prediction_log")
    )


def summary_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current articles with no successful, up-to-date summary in the prediction log."""
    inputs = QueryInputs(spark, data_dir)
    return run_reports.find_pending_articles(
        inputs.table("articles"),
        inputs.table("article_updates"),
        inputs.table("prediction_log"),
    )
