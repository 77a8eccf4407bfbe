"""Topic model that bundles the tweet normalizer, vocabulary, encoder and class list."""

import functools
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from textinfer.functions.sql import apply_to_column
from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.models.encoder import WEIGHTS_SCHEMA, Encoder
from textinfer.models.signature import Field, Signature
from textinfer.models.store import Manifest, read_manifest, save_model
from textinfer.models.tokenizer import Tokenizer
from textinfer.sources.tables import SCHEMAS

INPUT_EXAMPLE = "New solar farm opens by the coast #energy"


def build_scores_signature(classes: ClassList) -> Signature:
    """Build a model signature with a text input and one score output per topic."""
    outputs = tuple(Field(column, "double") for column in classes.columns.values())
    return Signature((Field("text", "string"),), outputs)


@dataclass(frozen=True)
class TopicModel:
    """Model that scores text by topic. Input text is normalized by default."""

    KIND = "topic_model"

    encoder: Encoder
    vocabulary: DataFrame
    emoji_names: Mapping[str, str]
    classes: ClassList = TWEET_CLASSES

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_table(self.vocabulary, self.emoji_names)

    @functools.cached_property
    def _scorer(self) -> Encoder:
        return replace(self.encoder, outputs=len(self.classes.names))

    def predict(self, text: str, normalize: bool = True) -> Column:
        """Return a struct of independent per-topic scores, which are all null for null text."""
        tokenizer = self.tokenizer if normalize else self.tokenizer.plain()
        return apply_to_column(
            self.classes.scores, self._scorer.embed_text(text, tokenizer)
        )

    def top_topic(self, text: str, normalize: bool = True) -> Column:
        """Return the name of the highest-scoring topic."""
        return apply_to_column(self.classes.top_topic, self.predict(text, normalize))

    @property
    def signature(self) -> Signature:
        return build_scores_signature(self.classes)

    def save(
        self, spark: SparkSession, path: str, signature: Signature | None = None
    ) -> None:
        def write_files(folder: str) -> None:
            self.encoder.weights.write.parquet(f"{folder}/weights")
            self.vocabulary.write.parquet(f"{folder}/vocabulary")

        settings = {
            "classes": self.classes.names,
            "input_length": self.encoder.length,
            "emoji_names": dict(self.emoji_names),
        }
        manifest = Manifest(
            self.KIND, signature or self.signature, settings, INPUT_EXAMPLE
        )
        save_model(spark, path, manifest, write_files)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        manifest = read_manifest(spark, path, cls.KIND)
        folder = f"{path}/{manifest.folder}"
        settings = manifest.settings
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
        return cls(
            Encoder(weights, settings["input_length"]),
            spark.read.schema(SCHEMAS["vocab_pieces"]).parquet(f"{folder}/vocabulary"),
            settings["emoji_names"],
            ClassList(tuple(settings["classes"])),
        )
