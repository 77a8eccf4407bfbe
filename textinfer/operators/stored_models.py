"""Publish models with a signature inferred from example input, and enforce it at inference."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from textinfer.functions.sql import identifier
from textinfer.models.custom import PackagedModel
from textinfer.models.encoder import Encoder
from textinfer.models.signature import Signature, validate_columns, resolve_text_column
from textinfer.models.store import read_manifest
from textinfer.models.summarizer import Summarizer
from textinfer.models.topic_model import TopicModel
from textinfer.operators.rows import with_struct_fields, with_result
from textinfer.operators.signatures import check_encoder_inputs, infer_signature

type Model = Summarizer | Encoder | TopicModel | PackagedModel

_MODEL_CLASSES_BY_KIND = {
    model_cls.KIND: model_cls
    for model_cls in (Summarizer, Encoder, TopicModel, PackagedModel)
}


def _with_outputs(df: DataFrame, prediction: Column, signature: Signature) -> DataFrame:
    if isinstance(df.select(prediction).schema[0].dataType, StructType):
        return with_struct_fields(df, prediction)
    return with_result(df, signature.outputs[0].name, prediction)


def publish_model(
    model: Summarizer | Encoder | TopicModel, example_df: DataFrame, path: str
) -> Signature:
    """Save a model with a signature inferred from an example input and its predictions."""
    prediction = model.predict(*map(identifier, example_df.columns))
    output_df = _with_outputs(example_df, prediction, model.signature)
    signature = infer_signature(
        output_df, example_df.columns, output_df.columns[len(example_df.columns) :]
    )
    model.save(example_df.sparkSession, path, signature)
    return signature


@dataclass(frozen=True)
class StoredModel:
    """A saved model of any kind. Call it with input column names to get a prediction column.

    A row that violates the signature yields null and never affects other rows.
    """

    model: Model
    signature: Signature

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredModel":
        manifest = read_manifest(spark, path)
        if manifest.kind not in _MODEL_CLASSES_BY_KIND:
            raise ValueError(
                f"a model of kind {manifest.kind!r} cannot be applied on its own"
            )
        return cls(
            _MODEL_CLASSES_BY_KIND[manifest.kind].load(spark, path), manifest.signature
        )

    def __call__(self, *columns: str) -> Column:
        return self.model.predict(*columns)

    def apply(
        self, df: DataFrame, text: str | None = None, output: str | None = None
    ) -> DataFrame:
        """Add the signature's output columns, or a single column named ``output``.

        Accepts batch and streaming DataFrames, and raises if the signature's input columns are
        missing or have the wrong types. ``text`` overrides the input column of a text model.
        Tensor inputs also get a ``problem`` column, which is null for valid rows.
        """
        fields = self.signature.inputs
        if isinstance(self.model, Encoder):
            df = check_encoder_inputs(df, self.model.vocabulary_size, fields[0].length)
            prediction = self()
        elif text:
            prediction = self(identifier(resolve_text_column(df, text)))
        else:
            validate_columns(df, fields)
            prediction = self(*(identifier(field.name) for field in fields))
        if output:
            return with_result(df, output, prediction)
        return _with_outputs(df, prediction, self.signature)
