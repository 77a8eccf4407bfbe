"""Queries that read and summarize articles."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from textinfer.jobs.summaries import (
    summarize_split,
    summarize_table,
    summarize_whole_documents,
    validate_staging,
)
from textinfer.jobs.summary_table import SummaryTable
from textinfer.models.summarizer import EXTRACTIVE_SUMMARIZER, Summarizer
from textinfer.operators.inference import summarize, summarize_with_models
from textinfer.operators.rows import first_rows, limit_rows
from textinfer.operators.summary_quality import (
    compare_with_lead_baseline,
    tag_summaries,
    measure_truncation_loss,
)
from textinfer.plans.inputs import QueryInputs
from textinfer.session import work_folder
from textinfer.sources.corpus import CURRENT_VERSION, read_corpus, write_corpus
from textinfer.streaming.replay import split_by_arrival_time

PREVIEW_ROWS = 10
CANDIDATE_SEEDS = (1, 2, 3)

_SUMMARY_COLUMNS = ("model_version", "words_read", "generated_summary")
_IS_CURRENT_VERSION = f"corpus_version = '{CURRENT_VERSION}'"


def read_corpus_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full corpus as JSON Lines and read back the training split."""
    corpus_dir = work_folder(spark, "corpus")
    write_corpus(QueryInputs(spark, data_dir).table("articles"), corpus_dir)
    return read_corpus(spark, corpus_dir, CURRENT_VERSION, "train")


def first_corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten training articles in corpus order, as a deterministic sample."""
    train_df = (
        QueryInputs(spark, data_dir)
        .table("articles")
        .filter(f"{_IS_CURRENT_VERSION} AND split = 'train'")
    )
    sample_df = first_rows(train_df, PREVIEW_ROWS, ["row_no", "id"])
    return sample_df.select("position", "id", "document", "summary")


def preview_production_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Production summarizer on ten arbitrary articles as a cheap check before a full run."""
    inputs = QueryInputs(spark, data_dir)
    sample_df = limit_rows(
        inputs.table("articles").select("id", "document", "summary"), PREVIEW_ROWS
    )
    summarized_df = summarize(
        sample_df, "document", inputs.production_summarizer(), "id"
    )
    return summarized_df.drop("words_read", "summary_words")


def summarize_production_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize articles with the latest Production model, write the result and read it back."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = work_folder(spark, "summaries")
    return summarize_table(
        spark, inputs.path("articles"), inputs.path("model_versions"), output_dir
    )


def summarize_extractive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20- to 40-word summary of each article from sentences ranked by word frequency."""
    summarized_df = summarize(
        QueryInputs(spark, data_dir).rows("articles"), "document", EXTRACTIVE_SUMMARIZER
    )
    return summarized_df.select("id", "generated_summary", "summary_words")


def summarize_beyond_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each full article in chunks, then recursively summarize the chunk summaries."""
    articles_path = QueryInputs(spark, data_dir).path("articles")
    return summarize_whole_documents(
        spark, articles_path, work_folder(spark, "whole-summaries")
    )


def summarize_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three candidate summaries per article, each reproducible from its seed."""
    articles_df = QueryInputs(spark, data_dir).rows("articles")
    models = [(Summarizer(seed=seed), {"seed": seed}) for seed in CANDIDATE_SEEDS]
    candidates_df = summarize_with_models(articles_df, "document", models, "id")
    return candidates_df.select("id", "seed", "words_read", "generated_summary")


def summarize_split_and_log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training split and return the logged settings, inputs, outputs and prompts."""
    articles_path = QueryInputs(spark, data_dir).path("articles")
    return summarize_split(spark, articles_path, work_folder(spark, "run-log"), "run_1")


def summarize_with_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each registered model version, then summarize every article with it."""
    inputs = QueryInputs(spark, data_dir)
    models_dir = work_folder(spark, "summarizers")
    models = []
    for version in inputs.registered("summarizer").versions:
        model_path = f"{models_dir}/{version.model_version}"
        Summarizer.from_version(version).save(spark, model_path)
        loaded_model = Summarizer.load(spark, model_path)
        models.append((loaded_model, asdict(loaded_model.settings)))
    return summarize_with_models(
        inputs.rows("articles"), "document", models, "id"
    ).select(
        "id",
        "model_version",
        "min_length",
        "max_length",
        "truncation",
        "do_sample",
        "words_read",
        "generated_summary",
    )


def validate_staging_summarizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's Staging and Production summaries with its reference summary."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = work_folder(spark, "validation")
    articles_path = inputs.path("articles")
    registry_path = inputs.path("model_versions")
    return validate_staging(
        spark,
        articles_path,
        registry_path,
        f"{output_dir}/summaries",
        f"{output_dir}/report",
    )


def summarize_and_tag_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's topic from its summary, as the full text exceeds the context window."""
    inputs = QueryInputs(spark, data_dir)
    summarized_df = summarize(
        inputs.rows("articles"), "document", EXTRACTIVE_SUMMARIZER
    )
    summary_pairs_df = summarized_df.select("id", "generated_summary", "summary")
    return tag_summaries(summary_pairs_df, inputs.topic_model()).drop("summary")


def evaluate_extractive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extractive summaries with the lead baseline (the first 40 words) for each split."""
    return compare_with_lead_baseline(QueryInputs(spark, data_dir).rows("articles"))


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the content truncated by the summarizer's 512-word context window for each split."""
    return measure_truncation_loss(QueryInputs(spark, data_dir).rows("articles"))


def _build_summary_table(inputs: QueryInputs, model: Summarizer) -> SummaryTable:
    table = SummaryTable(inputs.spark, work_folder(inputs.spark, "summary-table"))
    table.add_articles(inputs.rows("articles"), model)
    return table


def append_new_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary table after appending new articles from each batch of updates."""
    inputs = QueryInputs(spark, data_dir)
    model = inputs.production_summarizer()
    table = _build_summary_table(inputs, model)
    for batch_df in split_by_arrival_time(inputs.table("article_updates")):
        table.append_new(batch_df, model)
    return table.current().select("id", "update_id", *_SUMMARY_COLUMNS)


def merge_revised_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary table after merging each batch of inserts, updates and withdrawals."""
    inputs = QueryInputs(spark, data_dir)
    model = inputs.production_summarizer()
    table = _build_summary_table(inputs, model)
    for batch_df in split_by_arrival_time(inputs.table("article_updates")):
        table.merge(batch_df, model)
    return table.current().select("id", "update_id", *_SUMMARY_COLUMNS)


def resummarize_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize older corpus versions with the oldest model, then backfill with the promoted one."""
    inputs = QueryInputs(spark, data_dir)
    registered_model = inputs.registered("summarizer")
    articles_df = inputs.rows("articles")
    oldest_model = Summarizer.from_version(registered_model.versions[0])
    promoted_model = Summarizer.from_version(registered_model.newest("Production"))
    table = SummaryTable(spark, work_folder(spark, "summary-table"))
    table.add_articles(articles_df.filter(f"NOT {_IS_CURRENT_VERSION}"), oldest_model)
    table.add_articles(articles_df.filter(_IS_CURRENT_VERSION), promoted_model)
    table.resummarize(articles_df, promoted_model)
    return table.current().selectExpr(
        "id",
        "coalesce(previous_version, model_version) AS previous_version",
        "previous_version IS NOT NULL AS replaced",
        *_SUMMARY_COLUMNS,
    )
