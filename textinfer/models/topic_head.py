"""A trained classification head: a linear layer and softmax on the frozen encoder's pooled state."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession

from textinfer.functions.sql import apply_to_column, record
from textinfer.functions.topics import ClassList
from textinfer.models.encoder import Encoder
from textinfer.models.signature import Field, Signature
from textinfer.models.store import Manifest, read_manifest, save_model
from textinfer.models.tokenizer import Tokenizer


@dataclass(frozen=True)
class TopicHead:
    """A linear topic classifier. ``matrix`` and ``bias`` have one row per topic in ``classes``."""

    KIND = "topic_head"

    classes: ClassList
    matrix: np.ndarray
    bias: np.ndarray

    @property
    def signature(self) -> Signature:
        return Signature(
            (Field("pooled_state", "array<double>", self.matrix.shape[1]),),
            (Field("predicted_topic", "string"), Field("confidence", "double")),
        )

    def predict(self, text: str, tokenizer: Tokenizer, encoder: Encoder) -> Column:
        """Return a struct of the most likely topic and its probability."""

        def build_prediction(logits: str) -> str:
            exp_logit = f"exp(logit - array_max({logits}))"
            confidence = (
                f"1 / aggregate({logits}, 0D, (total, logit) -> total + {exp_logit})"
            )
            return record(
                {
                    "predicted_topic": self.classes.best_topic(logits),
                    "confidence": confidence,
                }
            )

        return apply_to_column(
            build_prediction,
            encoder.project_text(text, tokenizer, self.matrix, self.bias),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        settings = {
            "classes": self.classes.topics,
            "matrix": self.matrix.tolist(),
            "bias": self.bias.tolist(),
        }
        save_model(spark, path, Manifest(self.KIND, self.signature, settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicHead":
        settings = read_manifest(spark, path, cls.KIND).settings
        classes = ClassList(tuple(settings["classes"]))
        return cls(classes, np.array(settings["matrix"]), np.array(settings["bias"]))
