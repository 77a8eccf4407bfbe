"""Streaming jobs that ingest Parquet files from an input directory.

Each job returns its started query. If ``every`` is set to a trigger interval such as
``"1 minute"``, the query keeps running. Otherwise it processes all available data and stops, and
the next run resumes from the checkpoint.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from textinfer.jobs.any_model import with_registered_model
from textinfer.jobs.daily_scores import HourlyTopicCounts
from textinfer.jobs.summaries import load_registered_summarizer
from textinfer.jobs.summary_table import SummaryTable
from textinfer.models.topic_model import TopicModel
from textinfer.operators.signatures import get_vocabulary_size
from textinfer.sources.tables import SCHEMAS, read_known_table
from textinfer.streaming import inference
from textinfer.streaming.folders import append_to_folder, read_file_stream


def follow_articles(
    spark: SparkSession,
    inbox: str,
    registry_path: str,
    output_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
    exports: str | None = None,
) -> StreamingQuery:
    """Summarize incoming articles with the Production model and append them to ``output_path``."""
    model = load_registered_summarizer(spark, registry_path, exports=exports)
    articles = read_file_stream(spark, inbox, SCHEMAS["articles"])
    return inference.summarize_articles(articles, model, output_path, checkpoint, every)


def follow_updates(
    spark: SparkSession,
    inbox: str,
    registry_path: str,
    table_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
    exports: str | None = None,
) -> StreamingQuery:
    """Merge incoming article edits and withdrawals into a summary table."""
    model = load_registered_summarizer(spark, registry_path, exports=exports)
    updates = read_file_stream(spark, inbox, SCHEMAS["article_updates"])
    table = SummaryTable(spark, table_path)
    return inference.merge_summaries(updates, model, table, checkpoint, every)


def follow_tweets(
    spark: SparkSession,
    inbox: str,
    model: TopicModel,
    output_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Normalize and score incoming tweets and append them to ``output_path``."""
    tweets = read_file_stream(spark, inbox, SCHEMAS["tweets"])
    return inference.score_tweets(tweets, model, output_path, checkpoint, every)


def follow_by_name(
    spark: SparkSession,
    inbox: str,
    schema: str,
    registry_path: str,
    models_path: str,
    model_name: str,
    output_path: str,
    checkpoint: str,
    *,
    stage: str = "Production",
    text_column: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Score incoming rows with a registered model and append them to ``output_path``.

    The model version is resolved from ``stage`` at query start. ``schema`` is a DDL string or a
    table name from ``SCHEMAS``.
    """
    stream = read_file_stream(spark, inbox, SCHEMAS.get(schema, schema))
    scored_df = with_registered_model(
        stream, registry_path, models_path, model_name, stage, text_column
    )
    return append_to_folder(scored_df, output_path, checkpoint, every)


def follow_topic_counts(
    spark: SparkSession,
    inbox: str,
    model: TopicModel,
    output_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``HourlyTopicCounts`` at ``output_path``."""
    tweets = read_file_stream(spark, inbox, SCHEMAS["tweets"])
    counts = HourlyTopicCounts(spark, output_path, model)
    return inference.count_topics(tweets, counts, checkpoint, every)


def follow_tensors(
    spark: SparkSession,
    inbox: str,
    vocabulary_path: str,
    output_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Route incoming token ID and attention mask tensors to accepted or quarantine partitions."""
    vocabulary_size = get_vocabulary_size(
        read_known_table(spark, vocabulary_path, "vocab_pieces")
    )
    tensors = read_file_stream(spark, inbox, SCHEMAS["encoder_inputs"])
    return inference.validate_encoder_inputs(
        tensors, vocabulary_size, output_path, checkpoint, every
    )
