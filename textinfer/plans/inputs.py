"""Loaders for the tables and models that queries read from a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from textinfer.jobs.summaries import load_registered_summarizer
from textinfer.jobs.tweets import tweet_tokenizer
from textinfer.models.encoder import Encoder
from textinfer.models.registry import RegisteredModel
from textinfer.models.summarizer import Summarizer
from textinfer.models.tokenizer import Tokenizer, collect_emoji_names
from textinfer.models.topic_model import TopicModel
from textinfer.operators.examples import attach_topics
from textinfer.operators.inference import score_topics
from textinfer.operators.rows import deduplicate_tweets, deduplicate_by_key
from textinfer.operators.signatures import get_vocabulary_size
from textinfer.partitioning import prefilter_by_keys, repartition_if_small
from textinfer.sources.tables import load, table_path

WIDE_MODEL = "topic_model/1"
NARROW_MODEL = "topic_model/2"


@dataclass(frozen=True)
class QueryInputs:
    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)

    def rows(self, name: str) -> DataFrame:
        """Load a table for expensive per-row processing, repartitioning it if it is small."""
        return repartition_if_small(self.table(name))

    def emoji_names(self) -> dict[str, str]:
        return collect_emoji_names(self.table("emoji_names"))

    def vocabulary_size(self) -> int:
        return get_vocabulary_size(self.table("vocab_pieces"))

    def plain_tokenizer(self) -> Tokenizer:
        return Tokenizer.from_table(self.table("vocab_pieces"))

    def tweet_tokenizer(self) -> Tokenizer:
        return tweet_tokenizer(
            self.spark, self.path("vocab_pieces"), self.path("emoji_names")
        )

    def encoder(self, model_uri: str = WIDE_MODEL) -> Encoder:
        return Encoder.from_table(self.table("model_weights"), model_uri)

    def topic_model(self, model_uri: str = WIDE_MODEL) -> TopicModel:
        return TopicModel(
            self.encoder(model_uri), self.table("vocab_pieces"), self.emoji_names()
        )

    def registered(self, model_name: str) -> RegisteredModel:
        return RegisteredModel(self.table("model_versions"), model_name)

    def production_summarizer(self) -> Summarizer:
        return load_registered_summarizer(self.spark, self.path("model_versions"))

    def tweets(self) -> DataFrame:
        """Return deduplicated tweets with non-null text."""
        return deduplicate_tweets(self.table("tweets"))

    def tweet_rows(self) -> DataFrame:
        """Return tweets with non-null text, including duplicates."""
        return self.rows("tweets").filter("text IS NOT NULL")

    def labelled(self, tweets_df: DataFrame, how: str = "inner") -> DataFrame:
        return attach_topics(tweets_df, self.table("tweet_labels"), "tweet_id", how)

    def scored(self, tweets_df: DataFrame) -> DataFrame:
        return score_topics(tweets_df, "text", self.topic_model())

    def scores(self, tweets_df: DataFrame | None = None) -> DataFrame:
        """Return topic scores per tweet, deduplicating after scoring to avoid shuffling text."""
        scored_df = self.scored(self.tweet_rows() if tweets_df is None else tweets_df)
        return deduplicate_by_key(scored_df.drop("text"), "tweet_id")

    def labelled_scores(self) -> DataFrame:
        tweets_df = prefilter_by_keys(
            self.tweet_rows(), self.table("tweet_labels"), "tweet_id"
        )
        return self.labelled(self.scores(tweets_df))
