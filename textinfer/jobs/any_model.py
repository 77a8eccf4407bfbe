"""Batch inference on any table with a saved model, selected by path or by name and stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.models.registry import RegisteredModel
from textinfer.operators.inference import model_udf
from textinfer.partitioning import repartition_if_small
from textinfer.sources.results import write_results
from textinfer.sources.tables import read_known_table, read_table


def apply_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    *,
    text_column: str | None = None,
    output_column: str = "prediction",
    table_format: str = "parquet",
    mode: str = "overwrite",
    load_id: str | None = None,
) -> DataFrame:
    """Score ``text_column`` (default: the first column) with a saved model and write the results."""
    input_df = repartition_if_small(read_table(spark, input_path, table_format))
    model = model_udf(spark, model_path)
    scored_df = model.apply(input_df, text_column or input_df.columns[0], output_column)
    return write_results(scored_df, output_path, mode, table_format, load_id)


def with_registered_model(
    df: DataFrame,
    registry_path: str,
    models_path: str,
    model_name: str,
    stage: str | int,
    text_column: str | None = None,
) -> DataFrame:
    """Add ``model_uri``, ``model_version`` and model outputs to a batch or streaming DataFrame.

    The version is resolved once, and its artifacts are loaded from ``<models_path>/<model_uri>``.
    """
    spark = df.sparkSession
    registered_model = RegisteredModel(
        read_known_table(spark, registry_path, "model_versions"), model_name
    )
    version = registered_model.resolve(stage)
    model = model_udf(spark, f"{models_path}/{version.model_uri}")
    metadata_columns = {
        name: F.lit(version[name]) for name in ("model_uri", "model_version")
    }
    return model.apply(df.withColumns(metadata_columns), text_column)


def score_by_name(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    models_path: str,
    model_name: str,
    output_path: str,
    *,
    stage: str = "Production",
    text_column: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Score a table with a model selected by stage or version number, and write the results.

    Each row records the model version. If ``key`` is set, the other input columns are dropped.
    """
    input_df = repartition_if_small(read_table(spark, input_path))
    scored_df = with_registered_model(
        input_df, registry_path, models_path, model_name, stage, text_column
    )
    if key:
        scored_df = scored_df.drop(
            *set(input_df.columns) - {key, "model_uri", "model_version"}
        )
    return write_results(scored_df, output_path)
