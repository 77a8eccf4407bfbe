"""Streaming jobs. Each takes a streaming DataFrame from any source and returns a started query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textinfer.functions.sql import parse_exprs
from textinfer.jobs.daily_scores import HourlyTopicCounts
from textinfer.jobs.summary_table import SummaryTable
from textinfer.models.summarizer import Summarizer
from textinfer.models.topic_model import TopicModel
from textinfer.operators.inference import ModelUdf, batch_inference, summarize
from textinfer.operators.normalization import normalize_tweets
from textinfer.operators.signatures import check_encoder_inputs
from textinfer.streaming.folders import append_to_folder, apply_each_batch

# Streaming writes compact a partition once it spans more than this many directories.
MAX_FOLDERS = 32


def stream_inference(
    stream: DataFrame,
    udf: ModelUdf,
    text: str | None,
    output_column: str | None,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a model UDF to incoming rows and append them, with predictions, to ``output``."""
    predictions = batch_inference(stream, udf, text, output_column)
    return append_to_folder(predictions, output, checkpoint, interval)


def summarize_articles(
    articles: DataFrame,
    model: Summarizer,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming article and its generated summary to ``output``."""
    summarized_df = summarize(articles, "document", model, "id").drop("summary_words")
    return append_to_folder(summarized_df, output, checkpoint, interval)


def score_tweets(
    tweets: DataFrame,
    model: TopicModel,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming tweet's ID, normalized text and topic scores to ``output``."""
    normalized_df = normalize_tweets(tweets, "text", model.emoji_names).select(
        "tweet_id", "normalized"
    )
    return stream_inference(
        normalized_df, model.predict, "normalized", None, output, checkpoint, interval
    )


def merge_summaries(
    updates: DataFrame,
    model: Summarizer,
    table: SummaryTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of article updates into a summary table, handling out-of-order events."""

    def merge_batch(batch: DataFrame) -> None:
        table.merge(batch, model)
        table.compact(MAX_FOLDERS)

    return apply_each_batch(updates, merge_batch, checkpoint, interval)


def count_topics(
    tweets: DataFrame,
    counts: HourlyTopicCounts,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update hourly topic counts, handling late and duplicate tweets."""

    def update_counts(batch: DataFrame) -> None:
        counts.add(batch)
        counts.compact(MAX_FOLDERS)

    return apply_each_batch(tweets, update_counts, checkpoint, interval)


def validate_encoder_inputs(
    tensors: DataFrame,
    vocabulary_size: int,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sort arriving tensors into the folders ``verdict=accepted`` and ``verdict=quarantine``.

    One sink feeds both, so a row lands in exactly one. Read them through ``output`` with a filter
    on ``verdict``; that way files left by a failed task are skipped.
    """
    verdict = F.expr("if(problem IS NULL, 'accepted', 'quarantine')")
    validated_df = check_encoder_inputs(tensors, vocabulary_size).withColumn(
        "verdict", verdict
    )
    return append_to_folder(
        validated_df, output, checkpoint, interval, partition_by="verdict"
    )


def count_validation_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count the rows written by ``validate_encoder_inputs`` per day, sender and outcome."""
    return validated_df.groupBy(
        *parse_exprs(
            "to_date(received_at) AS day",
            "sender",
            "coalesce(problem, 'ok') AS outcome",
        )
    ).agg(*parse_exprs("count(*) AS examples", "min(example_id) AS first_example_id"))
