"""Normalize tweets and audit the resulting changes."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.emoji import emoji_class
from textinfer.functions.sql import (
    parse_exprs,
    identifier,
    literal,
    struct_array_literal,
)
from textinfer.functions.text import collapse_whitespace
from textinfer.functions.tweets import (
    fold_punctuation,
    is_false_mask,
    join_meridiem,
    mask_mentions,
    mask_token,
    mask_urls,
    name_emoji,
    normalize_tokens,
    normalize_tweet,
    split_clitics,
    split_negations,
    classify_token,
    tokenize_tweets,
)
from textinfer.models.signature import resolve_text_column


def normalize_tweets(
    df: DataFrame,
    text: str | None,
    emoji_names: Mapping[str, str],
    output: str = "normalized",
) -> DataFrame:
    """Append the normalized form of a text column."""
    column = identifier(resolve_text_column(df, text))
    return df.withColumn(output, F.expr(normalize_tweet(column, emoji_names)))


def list_masked_tokens(tweets: DataFrame, emoji_names: Mapping[str, str]) -> DataFrame:
    """Return one row per token, with its masked form and the masking rule that matched."""
    tokens_df = tweets.selectExpr(
        "tweet_id", f"posexplode({tokenize_tweets('text')}) AS (position, token)"
    )
    return tokens_df.selectExpr(
        "*",
        f"{classify_token('token', emoji_names)} AS kind",
        f"{mask_token('token', emoji_names)} AS masked",
    )


def audit_normalization(tweets: DataFrame, emoji_names: Mapping[str, str]) -> DataFrame:
    """Count changed tweets, masked tokens, replaced emoji and false-positive masks per language."""
    per_tweet_df = tweets.selectExpr(
        "lang", "text", f"coalesce({tokenize_tweets('text')}, array()) AS tokens"
    ).selectExpr(
        "lang",
        "text IS NULL AS no_text",
        f"{normalize_tokens('tokens', emoji_names)} != text AS changed",
        f"transform(tokens, token -> {classify_token('token', emoji_names)}) AS kinds",
        f"array_size(filter(tokens, token -> {is_false_mask('token')})) AS false_masks",
    )

    def count_tokens(kind: str) -> str:
        return f"sum(array_size(kinds) - array_size(array_remove(kinds, '{kind}')))"

    return per_tweet_df.groupBy("lang").agg(
        *parse_exprs(
            "count(*) AS tweets",
            "count_if(no_text) AS null_texts",
            "count_if(changed) AS changed",
            "sum(array_size(kinds)) AS tokens",
            f"{count_tokens('mention')} AS mentions",
            f"{count_tokens('link')} AS links",
            f"{count_tokens('emoji')} AS emoji",
            "sum(false_masks) AS false_masks",
        )
    )


def count_changes_by_step(
    tweets: DataFrame, emoji_names: Mapping[str, str]
) -> DataFrame:
    """Count the tweets changed by each normalization step, with the lowest ID as an example."""
    steps = {
        "fold_punctuation": fold_punctuation,
        "tokenize": tokenize_tweets,
        "mask_mentions": mask_mentions,
        "mask_urls": mask_urls,
        "name_emoji": lambda tokens: name_emoji(tokens, emoji_names),
        "split_negations": lambda tokens: split_negations(f"array_join({tokens}, ' ')"),
        "split_clitics": split_clitics,
        "join_meridiem": join_meridiem,
        "collapse_whitespace": collapse_whitespace,
    }
    flags, step_stats = [], []
    for position, (input_col, step) in enumerate(pairwise(["text", *steps]), start=1):
        tweets = tweets.selectExpr("*", f"{steps[step](input_col)} AS {step}")
        flags.append(
            f"concat_ws(' ', {input_col}) != concat_ws(' ', {step}) AS changed_{position}"
        )
        step_stats.append(
            {
                "position": literal(position),
                "step": literal(step),
                "changed": f"count_if(changed_{position})",
                "first_tweet_id": f"min(if(changed_{position}, tweet_id, NULL))",
            }
        )
    totals_df = tweets.selectExpr("tweet_id", *flags).selectExpr(
        f"{struct_array_literal(step_stats)} AS steps"
    )
    return totals_df.selectExpr("inline_outer(steps)")


def find_unmapped_emoji(tweets: DataFrame, emoji_names: Mapping[str, str]) -> DataFrame:
    """Return emoji code points missing from ``emoji_names``, with a tweet count for each."""
    symbols = f"array_distinct(regexp_extract_all(text, {literal(emoji_class())}, 0))"
    return (
        tweets.selectExpr("tweet_id", f"explode({symbols}) AS symbol")
        .filter(f"{classify_token('symbol', emoji_names)} = 'plain'")
        .groupBy("symbol")
        .agg(
            *parse_exprs(
                "count(DISTINCT tweet_id) AS tweets", "min(tweet_id) AS first_tweet_id"
            )
        )
    )


def find_non_idempotent_tweets(
    tweets: DataFrame, emoji_names: Mapping[str, str]
) -> DataFrame:
    """Return tweets that change when normalized a second time, with the output of both passes."""
    once = normalize_tweet("text", emoji_names)
    twice = normalize_tweet("once", emoji_names)
    forms = f"transform(array({once}), once -> named_struct('once', once, 'twice', {twice}))"
    # A DataFrame filter would be pushed below the projection and recompute the normalization.
    changed = f"inline(filter({forms}, form -> form.once != form.twice))"
    return tweets.selectExpr(
        "tweet_id", f"{changed} AS (normalized_once, normalized_twice)"
    )
