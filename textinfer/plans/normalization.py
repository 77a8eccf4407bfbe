"""Queries that tokenize and normalize tweets."""

from pyspark.sql import DataFrame, SparkSession

from textinfer.functions import social_grammar, tweets
from textinfer.jobs.tweets import normalize_table
from textinfer.operators.normalization import (
    audit_normalization,
    count_changes_by_step,
    list_masked_tokens,
    find_unmapped_emoji,
)
from textinfer.operators.rows import deduplicate_by_key
from textinfer.plans.inputs import QueryInputs
from textinfer.session import work_folder


def tokenize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each tweet with the topic model's grammar."""
    tokens_expr = f"{tweets.tokenize_tweets('text')} AS tokens"
    return (
        QueryInputs(spark, data_dir).rows("tweets").selectExpr("tweet_id", tokens_expr)
    )


def tokenize_tweets_full_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each tweet, keeping phone numbers, domains and emoji sequences as single tokens."""
    tokens_expr = f"{social_grammar.tokenize_social_text('text')} AS tokens"
    return (
        QueryInputs(spark, data_dir).rows("tweets").selectExpr("tweet_id", tokens_expr)
    )


def tokenize_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each help-desk reply, keeping contact details and symbols as single tokens."""
    tokens_expr = f"{social_grammar.tokenize_social_text('text')} AS tokens"
    return (
        QueryInputs(spark, data_dir).rows("replies").selectExpr("reply_id", tokens_expr)
    )


def mask_tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tweet token, with its masked form and the masking rule applied."""
    inputs = QueryInputs(spark, data_dir)
    return list_masked_tokens(inputs.tweets(), inputs.emoji_names())


def respace_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the spacing of contractions and times in tweets, without tokenizing or masking."""
    respaced_expr = f"{tweets.normalize_spacing('text')} AS respaced"
    return (
        QueryInputs(spark, data_dir)
        .rows("tweets")
        .selectExpr("tweet_id", respaced_expr)
    )


def normalize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize tweets for the topic model, write the result and read it back."""
    inputs = QueryInputs(spark, data_dir)
    output_dir = work_folder(spark, "normalized")
    return normalize_table(
        spark, inputs.path("tweets"), inputs.path("emoji_names"), output_dir
    )


def normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalization changes and incorrectly masked words per language."""
    inputs = QueryInputs(spark, data_dir)
    deduplicated_df = deduplicate_by_key(inputs.table("tweets"), "tweet_id")
    return audit_normalization(deduplicated_df, inputs.emoji_names())


def normalization_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets changed by each normalization step, to show which rules matter."""
    inputs = QueryInputs(spark, data_dir)
    return count_changes_by_step(inputs.tweets(), inputs.emoji_names())


def unnamed_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emoji in tweets that are missing from the name lookup table, to keep it up to date."""
    inputs = QueryInputs(spark, data_dir)
    return find_unmapped_emoji(inputs.rows("tweets"), inputs.emoji_names())
