"""Inference run log: the parameters of each run and every input, output and prompt.

``predictions`` and ``runs`` are plain Parquet tables partitioned by ``run_id``.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from textinfer.functions.sql import identifier, literal
from textinfer.partitioning import lookup_join
from textinfer.sources.results import write_results

_SCHEMAS = {
    "predictions": "run_id string, id string, input_text string, output_text string, prompt string",
    "runs": "run_id string, params map<string, string>",
}


def _run_partition_name(run_id: str) -> str:
    """Return the partition directory name, percent-encoding ASCII punctuation as Spark expects."""
    return "run_id=" + re.sub(
        r"[^\w\x80-\U0010FFFF]", lambda match: f"%{ord(match[0]):02X}", run_id
    )


def log_predictions(
    predictions: DataFrame,
    path: str,
    run_id: str,
    params: Mapping[str, str | int | float | bool],
    *,
    key: str = "id",
    input_column: str = "document",
    output_column: str = "generated_summary",
    prompt_column: str | None = None,
) -> None:
    """Log one run. Logging the same ``run_id`` again overwrites only that run's partitions."""
    if not run_id:
        raise ValueError("a run needs an id")
    log_df = predictions.selectExpr(
        f"string({identifier(key)}) AS id",
        f"string({identifier(input_column)}) AS input_text",
        f"string({identifier(output_column)}) AS output_text",
        f"string({identifier(prompt_column) if prompt_column else literal('')}) AS prompt",
    )
    params_expr = (
        f"from_json({literal(json.dumps(dict(params)))}, 'map<string, string>')"
    )
    params_df = predictions.sparkSession.sql(f"SELECT {params_expr} AS params")
    write_results(log_df, f"{path}/predictions/{_run_partition_name(run_id)}")
    write_results(params_df, f"{path}/runs/{_run_partition_name(run_id)}")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the predictions of all fully logged runs, joined with each run's ``params``."""
    predictions, runs = (
        spark.read.schema(_SCHEMAS[t]).parquet(f"{path}/{t}") for t in _SCHEMAS
    )
    return lookup_join(predictions, runs, "run_id", "id")
