"""Queries that replay a table through a streaming job, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession

from textinfer.jobs.daily_scores import HourlyTopicCounts
from textinfer.jobs.summary_table import SummaryTable
from textinfer.plans.inputs import QueryInputs
from textinfer.session import work_folder
from textinfer.sources.tables import SCHEMAS
from textinfer.streaming import inference
from textinfer.streaming.replay import replay_as_stream


def stream_summarize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a stream of all articles and read back the Parquet output."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = work_folder(spark, "streamed-summaries")
    model = inputs.production_summarizer()
    replay_as_stream(
        inputs.table("articles").select("id", "document", "summary"),
        lambda stream, checkpoint: inference.summarize_articles(
            stream, model, output_dir, checkpoint
        ),
    )
    return spark.read.parquet(output_dir)


def stream_merge_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's latest summary after merging late, duplicate and withdrawal updates."""
    inputs = QueryInputs(spark, data_dir)
    model = inputs.production_summarizer()
    table = SummaryTable(spark, work_folder(spark, "summary-table"))
    replay_as_stream(
        inputs.table("article_updates").drop("summary"),
        lambda stream, checkpoint: inference.merge_summaries(
            stream, model, table, checkpoint
        ),
    )
    return table.read().select(
        "id",
        "update_id",
        "withdrawn",
        "model_version",
        "words_read",
        "generated_summary",
    )


def stream_score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and score a stream of all tweets and read back the Parquet output."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = work_folder(spark, "streamed-scores")
    model = inputs.topic_model()
    replay_as_stream(
        inputs.table("tweets").select("tweet_id", "text"),
        lambda stream, checkpoint: inference.score_tweets(
            stream, model, output_dir, checkpoint
        ),
    )
    return spark.read.parquet(output_dir)


def stream_hourly_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per hour and topic from a stream with late and duplicate records."""
    inputs = QueryInputs(spark, data_dir)
    hourly_counts = HourlyTopicCounts(
        spark, work_folder(spark, "hourly-counts"), inputs.topic_model()
    )
    replay_as_stream(
        inputs.table("tweets").select("tweet_id", "created_at", "text"),
        lambda stream, checkpoint: inference.count_topics(
            stream, hourly_counts, checkpoint
        ),
    )
    return hourly_counts.read()


def stream_signature_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of encoder inputs and count valid and invalid rows per day and sender."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = work_folder(spark, "guarded-tensors")
    vocab_size = inputs.vocabulary_size()
    replay_as_stream(
        inputs.table("encoder_inputs"),
        lambda stream, checkpoint: inference.validate_encoder_inputs(
            stream, vocab_size, output_dir, checkpoint
        ),
    )
    validated_df = spark.read.schema(
        f"{SCHEMAS['encoder_inputs']}, problem string"
    ).parquet(output_dir)
    return inference.count_validation_outcomes(validated_df)
