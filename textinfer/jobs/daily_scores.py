"""Incrementally loaded tables of scored tweets, partitioned by posting date."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs, literal
from textinfer.models.topic_model import TopicModel
from textinfer.operators.inference import score_topics
from textinfer.operators.rows import deduplicate_by_key
from textinfer.partitioning import Reach, repartition_if_small
from textinfer.sources.files import scratch_table
from textinfer.sources.versioned import VersionedTable


@contextmanager
def _filter_new_tweets(tweets: DataFrame, table: VersionedTable) -> Iterator[DataFrame]:
    """Yield tweets with non-null text that are not yet in ``table``, scanning the source once.

    Duplicates share the same day, so the anti-join reads stored IDs only from the batch's day
    partitions, further pruned to the batch's ID ranges.
    """
    incoming_df = tweets.filter("text IS NOT NULL").selectExpr(
        "tweet_id", "created_at", "to_date(created_at) AS day", "text"
    )
    if not table.version:
        yield repartition_if_small(incoming_df)
        return
    with scratch_table(incoming_df) as batch_df:
        bounds = Reach.of(batch_df, "tweet_id", "day")
        yield batch_df.join(
            bounds.narrow(table.read(bounds.partitions)), "tweet_id", "left_anti"
        )


def _partition_by_day_and_id(df: DataFrame) -> DataFrame:
    """Rebalance by day and sort by ID, so large days write several files and small days one."""
    return df.hint("rebalance", "day").sortWithinPartitions("day", "tweet_id")


class DailyScores:
    """Per-tweet topic scores, partitioned by day and tagged with the load that inserted them."""

    def __init__(self, spark: SparkSession, path: str, model: TopicModel) -> None:
        score_fields = ", ".join(
            f"{column} double" for column in model.classes.quoted_columns
        )
        schema = f"tweet_id bigint, day date, {score_fields}, load string"
        self.storage = VersionedTable(spark, path, schema, "day")
        self.model = model

    def load(self, tweets: DataFrame, load_name: str) -> None:
        """Score the tweets that are not stored yet, and rewrite only the affected day partitions."""
        with _filter_new_tweets(tweets, self.storage) as new_df:
            scored_df = score_topics(new_df, "text", self.model).drop(
                "created_at", "text"
            )
            deduped_df = deduplicate_by_key(scored_df, "tweet_id").withColumn(
                "load", F.lit(load_name)
            )
            if not self.storage.version:
                self.storage.write(_partition_by_day_and_id(deduped_df))
                return
            with scratch_table(deduped_df) as staged_df:
                if affected_days := Reach.of(staged_df, "tweet_id", "day").partitions:
                    merged_df = staged_df.unionByName(self.storage.read(affected_days))
                    self.storage.write(
                        _partition_by_day_and_id(merged_df), replace=True
                    )

    def report(self, load_name: str) -> DataFrame:
        """Return each day's tweet count, mean scores and number of rows added by the given load."""
        added_count = f"count_if(load = {literal(load_name)})"
        return (
            self.storage.read()
            .groupBy("day")
            .agg(
                *parse_exprs(
                    "count(*) AS tweets",
                    f"{added_count} AS added",
                    f"{added_count} > 0 AS rewritten",
                    *self.model.classes.mean_scores(),
                )
            )
        )


def load_daily_scores(
    tweets: DataFrame, model: TopicModel, table_path: str, load_name: str
) -> DataFrame:
    """Load tweets into the daily score table, rewriting only the partitions with new tweets."""
    table = DailyScores(tweets.sparkSession, table_path, model)
    table.load(tweets, load_name)
    return table.report(load_name)


class HourlyTopicCounts:
    """Tweet counts by hour and top topic, counting late or duplicate tweets exactly once.

    Lateness is unbounded, so every ID must be retained. IDs are stored in the ``seen`` table rather
    than in streaming state. ``totals`` records the last ``seen`` version it includes and aggregates
    only newer rows, so stored tweets are never recounted.
    """

    def __init__(self, spark: SparkSession, path: str, model: TopicModel) -> None:
        key_fields = "day date, hour int, topic string"
        seen_schema = f"{key_fields}, score double, tweet_id bigint, delivery int"
        totals_schema = f"{key_fields}, tweets bigint, score double, month date"
        self.seen = VersionedTable(spark, f"{path}/tweets", seen_schema, "day")
        self.totals = VersionedTable(spark, f"{path}/counts", totals_schema, "month")
        self.model = model

    def read(self) -> DataFrame:
        """Return the counts as ``day, hour, topic, tweets, mean_score``."""
        return self.totals.read().selectExpr(
            "* EXCEPT (score, month)", "score / tweets mean_score"
        )

    def add(self, tweets: DataFrame) -> None:
        """Add a batch of tweets to the counts. Idempotent, even after a partial failure."""
        classes = self.model.classes
        with _filter_new_tweets(tweets, self.seen) as new_df:
            scored_df = score_topics(new_df, "text", self.model).drop("text")
            labeled_df = deduplicate_by_key(scored_df, "tweet_id").selectExpr(
                "day",
                "hour(created_at) AS hour",
                f"{classes.top_topic()} AS topic",
                f"{classes.top_score()} AS score",
                "tweet_id",
                f"{self.seen.version + 1} AS delivery",
            )
            self.seen.write(_partition_by_day_and_id(labeled_df))
        self._catch_up()

    def _catch_up(self) -> None:
        last_counted_version = self.totals.notes.get("counted", 0)
        if not (affected_days := self.seen.partitions(after=last_counted_version)):
            return
        new_df = self.seen.read(after=last_counted_version).filter(
            f"delivery > {last_counted_version}"
        )
        new_df = new_df.selectExpr(
            "day", "hour", "topic", "1L", "score", "trunc(day, 'month')"
        )
        combined_df = self.totals.read(f"{day[:-2]}01" for day in affected_days).union(
            new_df
        )
        agg_exprs = parse_exprs("sum(tweets) AS tweets", "sum(score) AS score")
        totals_df = combined_df.groupBy("month", "day", "hour", "topic").agg(*agg_exprs)
        self.totals.write(totals_df, replace=True, counted=self.seen.version)

    def compact(self, max_folders: int) -> None:
        """Compact the day partitions of ``seen`` that span more than ``max_folders`` folders."""
        if fragmented_days := self.seen.scattered(max_folders):
            self.seen.write(
                _partition_by_day_and_id(self.seen.read(fragmented_days)), replace=True
            )
