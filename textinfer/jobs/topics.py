"""Jobs for topic model packaging, scoring, calibration and training."""

import logging

from pyspark.sql import DataFrame, SparkSession

from textinfer.models.encoder import Encoder
from textinfer.models.store import model_exists
from textinfer.models.tokenizer import collect_emoji_names
from textinfer.models.topic_head import TopicHead
from textinfer.models.topic_model import TopicModel
from textinfer.operators.calibration import fit_calibration_curves
from textinfer.operators.examples import attach_topics
from textinfer.operators.inference import normalize_and_score, score_topics
from textinfer.operators.requests import explode_request_items
from textinfer.operators.rows import (
    deduplicate_tweets,
    with_struct_fields,
    deduplicate_by_key,
)
from textinfer.operators.training import accuracy_by_split, assign_splits, train_head
from textinfer.partitioning import repartition_if_small
from textinfer.sources.files import exists, scratch_table
from textinfer.sources.results import write_results
from textinfer.sources.tables import read_known_table, read_table

logger = logging.getLogger(__name__)


def assemble_topic_model(
    spark: SparkSession,
    weights_path: str,
    model_uri: str,
    vocabulary_path: str,
    emoji_path: str,
) -> TopicModel:
    """Build a topic model from the weights, vocabulary and emoji tables."""
    return TopicModel(
        Encoder.from_table(
            read_known_table(spark, weights_path, "model_weights"), model_uri
        ),
        read_known_table(spark, vocabulary_path, "vocab_pieces"),
        collect_emoji_names(read_known_table(spark, emoji_path, "emoji_names")),
    )


def package_topic_model(
    spark: SparkSession,
    weights_path: str,
    model_uri: str,
    vocabulary_path: str,
    emoji_path: str,
    model_path: str,
) -> None:
    """Save weights, vocabulary, emoji list, class list and signature as one model artifact."""
    model = assemble_topic_model(
        spark, weights_path, model_uri, vocabulary_path, emoji_path
    )
    model.save(spark, model_path)


def score_table(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    *,
    text_column: str = "text",
    key: str = "tweet_id",
) -> DataFrame:
    """Write the key, normalized text and topic scores for each row."""
    model = TopicModel.load(spark, model_path)
    scored = normalize_and_score(
        repartition_if_small(read_table(spark, input_path)), text_column, model
    )
    columns = [key, "normalized", *model.classes.quoted_columns]
    return write_results(scored.select(columns), output_path)


def answer_requests(
    requests: DataFrame, model: TopicModel, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write topic scores for each text in the queued requests and quarantine malformed records."""
    with scratch_table(
        explode_request_items(deduplicate_by_key(requests, "request_id"))
    ) as items:
        write_results(items.filter("problem IS NOT NULL").drop("text"), quarantine_path)
        valid_df = repartition_if_small(
            items.filter("problem IS NULL").select("request_id", "position", "text")
        )
        return write_results(
            score_topics(valid_df, "text", model).drop("text"), output_path
        )


def calibrate(
    tweets: DataFrame, labels: DataFrame, model: TopicModel, curves_path: str
) -> DataFrame:
    """Fit and write per-topic calibration curves that map scores to probabilities."""
    labelled = attach_topics(
        deduplicate_tweets(tweets), labels, "tweet_id", "inner", model.classes
    )
    curves = fit_calibration_curves(
        score_topics(labelled, "text", model), model.classes
    )
    return write_results(curves, curves_path)


def train_and_predict(
    tweets: DataFrame, labels: DataFrame, model: TopicModel, output_path: str
) -> DataFrame:
    """Train a classification head on 80% of the labelled tweets and predict every tweet's topic.

    Writes ``head``, ``predictions`` and ``accuracy`` under ``output_path``. An interrupted run
    resumes from its saved head; retraining after a completed run requires a new path.
    """
    spark = tweets.sparkSession
    head_path = f"{output_path}/head"
    if exists(spark, report_path := f"{output_path}/accuracy"):
        raise FileExistsError(f"{output_path} already holds a finished training run")
    examples = assign_splits(
        attach_topics(
            deduplicate_tweets(tweets), labels, "tweet_id", "left", model.classes
        )
    ).select("tweet_id", "role", "labelled_topic", "text")
    if not model_exists(spark, head_path):
        train_df = examples.filter("labelled_topic IS NOT NULL AND role = 'train'")
        train_head(train_df, model.tokenizer, model.encoder, model.classes).save(
            spark, head_path
        )
    prediction_col = TopicHead.load(spark, head_path).predict(
        "text", model.tokenizer, model.encoder
    )
    predictions = write_results(
        with_struct_fields(examples, prediction_col).drop("text"),
        f"{output_path}/predictions",
    )
    for row in write_results(accuracy_by_split(predictions), report_path).collect():
        logger.info(
            "accuracy on %d %s tweets: %.3f", row.tweets, row.role, row.accuracy
        )
    return predictions
