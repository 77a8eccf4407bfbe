"""Batch summarization jobs for production, tracked runs and pre-promotion validation.

The registry stores each version's settings and base model name. To run those base models, pass
``exports``, a directory with one saved ``BaseSummaryModel`` per name. Otherwise, the jobs fall
back to extractive summarization.
"""

from dataclasses import asdict, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from textinfer.functions.sql import parse_exprs, literal
from textinfer.models.generation import INPUT_WINDOW, SummarySettings
from textinfer.models.registry import RegisteredModel
from textinfer.models.store import model_exists
from textinfer.models.summarizer import EXTRACTIVE_SUMMARIZER, Summarizer
from textinfer.operators.inference import summarize, summarize_with_models
from textinfer.operators.long_summaries import summarize_hierarchically
from textinfer.operators.summary_quality import with_unigram_overlap
from textinfer.partitioning import repartition_if_small
from textinfer.sources import files
from textinfer.sources.corpus import CURRENT_VERSION, SPLITS
from textinfer.sources.results import write_results
from textinfer.sources.run_log import log_predictions, read_run_log
from textinfer.sources.tables import read_known_table, read_table


def load_registered_summarizer(
    spark: SparkSession,
    registry_path: str,
    model_name: str = "summarizer",
    stage: str = "Production",
    seed: int = 0,
    exports: str | None = None,
) -> Summarizer:
    """Load the latest version of a registered summarizer in the given stage."""
    registered_model = RegisteredModel(
        read_known_table(spark, registry_path, "model_versions"), model_name
    )
    return Summarizer.from_version(registered_model.newest(stage), seed, exports)


def summarize_table(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    output_path: str,
    *,
    table_format: str = "parquet",
    model_name: str = "summarizer",
    stage: str = "Production",
    seed: int = 0,
    exports: str | None = None,
) -> DataFrame:
    """Add a summary of each row's ``document`` and write the resulting table."""
    model = load_registered_summarizer(
        spark, registry_path, model_name, stage, seed, exports
    )
    input_df = repartition_if_small(read_table(spark, input_path, table_format))
    summaries_df = summarize(
        input_df, "document", model, "id" if "id" in input_df.columns else None
    )
    return write_results(
        summaries_df.drop("summary_words"), output_path, table_format=table_format
    )


def summarize_whole_documents(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    model_path: str | None = None,
    window: int = INPUT_WINDOW,
) -> DataFrame:
    """Summarize each full ``document`` hierarchically in window-sized chunks and write the results.

    ``model_path`` points to a saved summarizer; the extractive summarizer is used by default.
    """
    model = Summarizer.load(spark, model_path) if model_path else EXTRACTIVE_SUMMARIZER
    non_truncating_model = replace(
        model, settings=replace(model.settings, truncation=False)
    )
    input_df = repartition_if_small(read_table(spark, input_path))
    summaries_df = summarize_hierarchically(
        input_df, "document", non_truncating_model.predict, "id", window
    )
    return write_results(summaries_df, output_path)


def summarize_split(
    spark: SparkSession,
    input_path: str,
    log_path: str,
    run_id: str,
    *,
    corpus_version: str = CURRENT_VERSION,
    split: str = "train",
    min_length: int = SummarySettings.min_length,
    max_length: int = SummarySettings.max_length,
    truncation: bool = SummarySettings.truncation,
    do_sample: bool = SummarySettings.do_sample,
    seed: int = 0,
    export: str | None = None,
) -> DataFrame:
    """Summarize one split of a corpus as a logged run, and save the run's model.

    A ``run_id`` can be reused only for the same split with the same settings.
    """
    split_filter = (
        f"corpus_version = {literal(corpus_version)} AND split = {literal(split)}"
    )
    articles_df = repartition_if_small(
        read_table(spark, input_path).filter(split_filter)
    )
    if (
        corpus_version != CURRENT_VERSION or split not in SPLITS
    ) and articles_df.isEmpty():
        raise LookupError(
            f"{input_path} has no split {split!r} in version {corpus_version!r}"
        )
    settings = SummarySettings(min_length, max_length, truncation, do_sample)
    model = Summarizer(settings, seed)
    model_path = get_run_model_path(log_path, run_id)
    if export:
        model = model.written_by(export)
    if not files.exists(spark, filter_path := f"{model_path}/selection.txt"):
        files.write_bytes_atomically(spark, filter_path, split_filter.encode())
    if (saved_filter := files.read_bytes(spark, filter_path).decode()) != split_filter:
        raise ValueError(f"run {run_id!r} was started for {saved_filter}")
    if not model_exists(spark, model_path):
        model.save(spark, model_path)
    saved_model = Summarizer.load(spark, model_path)
    if (saved_model.name, saved_model.settings, saved_model.seed) != (
        model.name,
        settings,
        seed,
    ):
        raise ValueError(
            f"run {run_id!r} was started with another model or other settings"
        )
    params = {"hf_model_name": model.name, **asdict(model.settings)}
    log_predictions(
        summarize(articles_df, "document", model, "id"), log_path, run_id, params
    )
    return read_summary_log(spark, log_path).filter(f"run_id = {literal(run_id)}")


def read_summary_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the log written by ``summarize_split``, flattening ``params`` into typed columns."""
    return read_run_log(spark, log_path).selectExpr(
        "* EXCEPT (params)",
        "params.hf_model_name",
        "int(params.min_length) AS min_length",
        "int(params.max_length) AS max_length",
        "boolean(params.truncation) AS truncation",
        "boolean(params.do_sample) AS do_sample",
    )


def get_run_model_path(log_path: str, run_id: str) -> str:
    """Return the path where ``summarize_split`` saves a run's model."""
    return f"{log_path}/models/run-{quote(run_id, safe='')}"


def validate_staging(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    output_path: str,
    report_path: str,
    *,
    model_name: str = "summarizer",
    seed: int = 0,
    exports: str | None = None,
) -> DataFrame:
    """Evaluate the Staging and Production summarizers against the reference summaries."""
    registered_model = RegisteredModel(
        read_known_table(spark, registry_path, "model_versions"), model_name
    )
    models = [
        (
            Summarizer.from_version(registered_model.newest(stage), seed, exports),
            {"stage": stage},
        )
        for stage in ("Staging", "Production")
    ]
    articles_df = repartition_if_small(
        read_table(spark, input_path).select("id", "document", "summary")
    )
    evaluated_df = with_unigram_overlap(
        summarize_with_models(articles_df, "document", models, "id")
    )
    results_df = write_results(evaluated_df.drop("document", "summary"), output_path)
    report_df = results_df.groupBy("stage", "model_version").agg(
        *parse_exprs(
            "count(generated_summary) AS summaries",
            "avg(summary_words) AS mean_words",
            "avg(unigram_f1) AS unigram_f1",
        )
    )
    write_results(report_df, report_path)
    return results_df.drop("summary_words")
