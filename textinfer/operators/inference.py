"""Model inference on DataFrames. Operators are stateless and shuffle-free, so support streaming."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import identifier, literal, struct_array_literal
from textinfer.functions.text import extract_output
from textinfer.functions.topics import TWEET_CLASSES, ClassList
from textinfer.functions.vectors import dense_layer, tanh_gelu
from textinfer.models.custom import CustomModel, save_custom_model
from textinfer.models.encoder import Encoder
from textinfer.models.signature import Signature, resolve_text_column
from textinfer.models.summarizer import Summarizer, build_results_column
from textinfer.models.tokenizer import Tokenizer
from textinfer.models.topic_model import TopicModel
from textinfer.operators.normalization import normalize_tweets
from textinfer.operators.rows import with_struct_fields, with_result
from textinfer.operators.stored_models import StoredModel
from textinfer.session import work_folder

ModelUdf = Callable[..., Column]


def model_udf(spark: SparkSession, model_path: str) -> StoredModel:
    """Load a saved model, with its settings and signature, as a UDF that takes column names."""
    return StoredModel.load(spark, model_path)


def custom_model_udf(
    spark: SparkSession,
    model: CustomModel,
    signature: Signature,
    artifacts: Mapping[str, str] | None = None,
) -> ModelUdf:
    """Save a custom model to the shared work directory and reload it as a UDF."""
    path = work_folder(spark, "custom-model")
    save_custom_model(spark, path, model, signature, artifacts)
    return model_udf(spark, path)


def batch_inference(
    df: DataFrame, udf: ModelUdf, text: str | None = None, output: str | None = None
) -> DataFrame:
    """Apply a model to a text column (the first by default), preserving all rows and columns.

    The result is appended as ``output`` if given, or otherwise expanded to one column per field.
    """
    result = udf(identifier(resolve_text_column(df, text)))
    return with_result(df, output, result) if output else with_struct_fields(df, result)


def summarize(
    df: DataFrame, text: str | None, model: Summarizer, key: str | None = None
) -> DataFrame:
    """Append ``model_version``, ``words_read``, ``generated_summary`` and ``summary_words``."""
    result = model.result(
        identifier(resolve_text_column(df, text)), key and identifier(key)
    )
    columns = {
        name: F.expr(sql) for name, sql in _summary_columns("_result", model).items()
    }
    return with_result(df, "_result", result).withColumns(columns).drop("_result")


def summarize_with_models(
    df: DataFrame,
    text: str | None,
    models: list[tuple[Summarizer, Mapping[str, object]]],
    key: str | None = None,
) -> DataFrame:
    """Run ``summarize`` with several models in one scan, returning a row per input row and model.

    Each model is paired with the literal columns that identify its output rows.
    """
    document = identifier(resolve_text_column(df, text))
    row_key = key and identifier(key)
    results = build_results_column([model for model, _ in models], document, row_key)
    summary_structs = struct_array_literal(
        {column: literal(value) for column, value in constants.items()}
        | _summary_columns(f"_results.model_{index}", model)
        for index, (model, constants) in enumerate(models)
    )
    summarized_df = with_result(df, "_results", results)
    return summarized_df.selectExpr("* EXCEPT (_results)", f"inline({summary_structs})")


def _summary_columns(result: str, model: Summarizer) -> dict[str, str]:
    return {
        "model_version": f"int({literal(model.version)})",
        "words_read": f"{result}.input_length",
        "generated_summary": extract_output(result),
        "summary_words": f"{result}.summary_length",
    }


def encode_tokens(tensors_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per non-padding token with its hidden state, given valid input tensors.

    ``pooled`` flags the first token of each sequence.
    """
    return (
        tensors_df.withColumn("_states", encoder.token_states())
        .selectExpr("* EXCEPT (_states)", "inline_outer(_states)")
        .selectExpr("*", "position = 0 AS pooled")
    )


def embed_text(
    df: DataFrame, text: str | None, tokenizer: Tokenizer, encoder: Encoder
) -> DataFrame:
    """Append each text's embedding as ``vector``."""
    column = identifier(resolve_text_column(df, text))
    return with_result(df, "vector", encoder.embed_text(column, tokenizer))


def score_vectors(
    df: DataFrame, vector_col: str, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Append one score per topic, computed from a column of model output vectors."""
    return with_struct_fields(df, F.expr(classes.scores(identifier(vector_col))))


def score_states(
    df: DataFrame, state_col: str, encoder: Encoder, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Append one score per topic, computed from pooled hidden states. Runs entirely in the JVM."""
    outputs = dense_layer(
        identifier(state_col), *encoder.leading_layer(len(classes.names))
    )
    return with_struct_fields(df, F.expr(classes.scores(tanh_gelu(outputs))))


def score_topics(df: DataFrame, text: str | None, model: TopicModel) -> DataFrame:
    """Append one independent score per topic."""
    return batch_inference(df, model.predict, text)


def normalize_and_score(
    df: DataFrame, text: str | None, model: TopicModel
) -> DataFrame:
    """Append ``normalized`` and its topic scores. The model normalizes that text a second time."""
    return score_topics(
        normalize_tweets(df, text, model.emoji_names), "normalized", model
    )
