"""Reports on scored tweets: deduplicated tweets with one score column per topic.

Every report aggregates before the shuffle, so skew by author, hashtag or day is not a problem.
Window functions run only over those aggregates, which have a few rows per calendar day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs, literal, struct_array_literal
from textinfer.functions.text import ascii_lower
from textinfer.functions.topics import TWEET_CLASSES, ClassList, quantize_score
from textinfer.functions.tweets import tokenize_tweets
from textinfer.models.sharing import ship_package
from textinfer.operators.rows import deduplicate_by_key

WEEK_DAYS = 7

# Bins of width 0.01 covering [0.4576, 0.6988], the score range after tanh, GELU and the sigmoid.
SCORE_BINS = range(45, 70)

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def with_top_topic(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Add a ``topic`` column holding the highest-scoring topic."""
    return scored_df.withColumn("topic", F.expr(classes.top_topic()))


def _with_day(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("day", F.expr("to_date(created_at)"))


def _topic_count_expr(topic: str) -> str:
    return f"count_if(topic = {literal(topic)})"


def _select_top_rows(table: pa.Table, score_cols: list[str], n: int) -> pa.Table:
    """Return the deduplicated tweets that rank in the top ``n`` of any score column."""
    ids, unique_indices = np.unique(table["tweet_id"].to_numpy(), return_index=True)
    rankings = (
        np.lexsort((ids, -np.rint(table[name].to_numpy()[unique_indices] * 1e6)))
        for name in score_cols
    )
    return table.take(unique_indices[np.unique([order[:n] for order in rankings])])


def get_top_tweets(
    scored_df: DataFrame, n: int = 20, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Return the ``n`` highest-scoring tweets per topic. The input may contain duplicates.

    Each task keeps only a running top ``n`` per topic, so only those rows are sorted and shuffled.
    """
    score_cols = list(classes.columns.values())

    def select_partition_top_n(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_batches = []
        for batch in batches:
            top_batches = _select_top_rows(
                pa.Table.from_batches([*top_batches, batch]), score_cols, n
            ).to_batches()
        yield from top_batches

    ship_package(scored_df.sparkSession)
    tweets_df = scored_df.selectExpr("tweet_id", "text", *classes.quoted_columns)
    order_by = f"{quantize_score('score')} DESC, tweet_id"
    rank_expr = f"row_number() OVER (PARTITION BY topic ORDER BY {order_by})"
    return (
        deduplicate_by_key(
            tweets_df.mapInArrow(select_partition_top_n, tweets_df.schema), "tweet_id"
        )
        .selectExpr("tweet_id", "text", classes.score_rows())
        .selectExpr("topic", f"{rank_expr} AS place", "tweet_id", "text", "score")
        .filter(f"place <= {n}")
    )


def compute_daily_trend(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Compute each topic's share of tweets per day and over a trailing seven-day window."""
    topic_stats_expr = struct_array_literal(
        {
            "topic": literal(topic),
            "tweets": _topic_count_expr(topic),
            "mean_score": f"avg({column})",
        }
        for topic, column in zip(classes.topics, classes.quoted_columns)
    )
    week_window = (
        f"(PARTITION BY topic ORDER BY unix_date(day) RANGE {WEEK_DAYS - 1} PRECEDING)"
    )
    return (
        _with_day(with_top_topic(scored_df, classes))
        .groupBy("day")
        .agg(*parse_exprs("count(*) AS total", f"{topic_stats_expr} AS topics"))
        .selectExpr("day", "total", "inline_outer(topics)")
        .selectExpr(
            "day",
            "topic",
            "tweets",
            "tweets / total AS share",
            "mean_score",
            f"sum(tweets) OVER {week_window} / sum(total) OVER {week_window} AS week_share",
        )
    )


def build_author_profiles(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Compute each author's mean scores and most frequent topic."""
    topic_counts_expr = (
        f"array({', '.join(map(_topic_count_expr, classes.topics))}) AS wins"
    )
    return (
        with_top_topic(scored_df.filter("author_id IS NOT NULL"), classes)
        .groupBy("author_id")
        .agg(
            *parse_exprs(
                "count(*) AS tweets", *classes.mean_scores(), topic_counts_expr
            )
        )
        .selectExpr(
            "* EXCEPT (wins)",
            f"{classes.best_topic('wins')} AS main_topic",
            "array_max(wins) / tweets AS main_share",
        )
    )


def build_hashtag_profiles(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Compute tweet and author counts and mean scores per hashtag, ignoring duplicate tweets."""
    hashtags_expr = f"filter({tokenize_tweets('text')}, token -> startswith(token, '#') AND token != '#')"
    exploded_df = scored_df.selectExpr("*", f"explode({hashtags_expr}) AS tag")
    return (
        exploded_df.withColumn("hashtag", F.expr(ascii_lower("tag")))
        .dropDuplicates(["tweet_id", "hashtag"])
        .groupBy("hashtag")
        .agg(
            *parse_exprs(
                "count(*) AS tweets",
                "count(DISTINCT author_id) AS authors",
                *classes.mean_scores(),
            )
        )
    )


def estimate_author_reach(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Estimate distinct authors per topic, daily and over a trailing seven-day window.

    The input is scanned once: each day's HLL sketch is merged into the seven windows containing it.
    """
    sketch_expr = f"hll_sketch_agg(author_id, {SKETCH_BITS}) AS sketch"
    return (
        _with_day(with_top_topic(scored_df, classes))
        .groupBy("day", "topic")
        .agg(*parse_exprs("count(*) AS tweets", sketch_expr))
        .selectExpr("*", f"explode(sequence(0, {WEEK_DAYS - 1})) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"), "topic")
        .agg(
            *parse_exprs(
                "max(if(age = 0, tweets, NULL)) AS tweets",
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS authors",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS week_authors",
            )
        )
        .filter("tweets IS NOT NULL")
    )


def compute_score_drift(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Compute the population stability index (PSI) per day and topic against all prior days."""

    def sum_prior_days(count_col: str) -> str:
        return f"sum({count_col}) OVER (PARTITION BY topic, bin ORDER BY day) - {count_col}"

    def smoothed_share(count_col: str, total_col: str) -> str:
        return (
            f"(({count_col} + 0.5D) / ({total_col} + {literal(len(SCORE_BINS) / 2)}))"
        )

    current = smoothed_share("in_bin", "tweets")
    baseline = smoothed_share("earlier_in_bin", "earlier_tweets")
    psi_expr = f"if(earlier_tweets > 0, sum(({current} - {baseline}) * ln({current} / {baseline})), NULL)"
    return (
        _with_day(scored_df)
        .selectExpr("day", classes.score_rows())
        .groupBy("day", "topic", F.expr("int(floor(100 * score)) AS bin"))
        .count()
        .groupBy("day", "topic")
        .agg(
            *parse_exprs(
                "sum(count) AS tweets",
                "map_from_entries(collect_list(struct(bin, count))) AS bins",
            )
        )
        .selectExpr("*", f"explode({literal(SCORE_BINS)}) AS bin")
        .selectExpr(
            "* EXCEPT (bins)", "coalesce(try_element_at(bins, bin), 0) AS in_bin"
        )
        .selectExpr(
            "*",
            f"{sum_prior_days('in_bin')} AS earlier_in_bin",
            f"{sum_prior_days('tweets')} AS earlier_tweets",
        )
        .groupBy("day", "topic", "tweets", "earlier_tweets")
        .agg(F.expr(f"{psi_expr} AS drift"))
    )


def compute_topic_shares(
    scored_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Return one row per topic with the total number of ``tweets`` and the topic's ``share``."""
    topic_counts_expr = struct_array_literal(
        {"topic": literal(topic), "wins": _topic_count_expr(topic)}
        for topic in classes.topics
    )
    return (
        with_top_topic(scored_df, classes)
        .selectExpr("count(*) AS tweets", f"{topic_counts_expr} AS topics")
        .selectExpr("tweets", "inline_outer(topics)")
        .selectExpr("topic", "tweets", "try_divide(wins, tweets) AS share")
    )
