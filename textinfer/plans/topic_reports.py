"""Queries that report on topic scores and evaluate them against the annotated labels.

All queries deduplicate tweets and exclude tweets with null text.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from textinfer.functions.topics import TWEET_CLASSES
from textinfer.jobs.topics import calibrate, train_and_predict
from textinfer.operators import topic_quality, topic_reports
from textinfer.operators.calibration import (
    apply_calibration_curves,
    fit_calibration_curves,
)
from textinfer.operators.rows import sample_rows, deduplicate_by_key
from textinfer.plans.inputs import QueryInputs
from textinfer.session import materialize, work_folder

SAMPLE_SIZE = 2000


def top_tweets_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring tweets for each topic."""
    inputs = QueryInputs(spark, data_dir)
    return topic_reports.get_top_tweets(inputs.scored(inputs.tweet_rows()))


def daily_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's daily share of tweets with its rolling 7-day share."""
    inputs = QueryInputs(spark, data_dir)
    return topic_reports.compute_daily_trend(inputs.scores())


def author_topic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean scores and most frequent topic for each author."""
    inputs = QueryInputs(spark, data_dir)
    return topic_reports.build_author_profiles(inputs.scores())


def hashtag_topic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweet count, author count and mean scores for each hashtag."""
    inputs = QueryInputs(spark, data_dir)
    candidate_tweets = inputs.tweet_rows().filter("contains(text, '#')")
    return topic_reports.build_hashtag_profiles(inputs.scored(candidate_tweets))


def topic_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct author counts per topic, daily and over a rolling week."""
    inputs = QueryInputs(spark, data_dir)
    return topic_reports.estimate_author_reach(inputs.scores())


def topic_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's score distribution relative to all previous days."""
    inputs = QueryInputs(spark, data_dir)
    return topic_reports.compute_score_drift(inputs.scores())


def estimate_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the topic distribution of all tweets by scoring a random sample."""
    inputs = QueryInputs(spark, data_dir)
    tweets = inputs.table("tweets").filter("text IS NOT NULL")
    population_size = tweets.selectExpr("count(DISTINCT tweet_id)").scalar()
    shares = topic_reports.compute_topic_shares(
        inputs.scored(sample_rows(tweets, SAMPLE_SIZE, "tweet_id"))
    )
    return shares.withColumn("population", population_size).selectExpr(
        "topic", "population", "tweets AS sampled", "share"
    )


def topic_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of predicted vs. labelled topics, with recall and precision."""
    inputs = QueryInputs(spark, data_dir)
    return topic_quality.confusion_matrix(inputs.labelled_scores())


def topic_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each topic on the labelled tweets."""
    inputs = QueryInputs(spark, data_dir)
    return topic_quality.compute_roc_auc(inputs.labelled_scores())


def topic_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for each topic."""
    inputs = QueryInputs(spark, data_dir)
    return topic_quality.find_best_thresholds(inputs.labelled_scores())


def compare_topic_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Production and Staging topic predictions with each other and with the labels."""
    inputs = QueryInputs(spark, data_dir)
    registered_model = inputs.registered("topic_model")
    production = inputs.topic_model(registered_model.newest("Production").model_uri)
    staging = replace(
        production, encoder=inputs.encoder(registered_model.newest("Staging").model_uri)
    )
    predictions = topic_quality.predict_with_both_models(
        inputs.tweet_rows(), production, staging
    )
    return topic_quality.compute_model_agreement(
        inputs.labelled(deduplicate_by_key(predictions, "tweet_id"), "left")
    )


def calibrate_topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the per-topic calibration curves that map scores to probabilities."""
    inputs = QueryInputs(spark, data_dir)
    tweets = inputs.table("tweets")
    labels = inputs.table("tweet_labels")
    return calibrate(tweets, labels, inputs.topic_model(), work_folder(spark, "curves"))


def topic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's topic probabilities, calibrated on the labelled tweets."""
    inputs = QueryInputs(spark, data_dir)
    score_columns = TWEET_CLASSES.columns.values()
    scores = materialize(inputs.scores().select("tweet_id", *score_columns), "scores")
    return apply_calibration_curves(
        scores, fit_calibration_curves(inputs.labelled(scores))
    ).drop(*score_columns)


def train_topic_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classification head on the labelled tweets and predict every tweet's topic."""
    inputs = QueryInputs(spark, data_dir)
    tweets = inputs.table("tweets")
    labels = inputs.table("tweet_labels")
    return train_and_predict(
        tweets, labels, inputs.topic_model(), work_folder(spark, "head")
    )
