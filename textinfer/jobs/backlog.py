"""Backfill summaries for articles that have no usable summary in the prediction log."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textinfer.functions.sql import literal
from textinfer.jobs.summaries import load_registered_summarizer
from textinfer.operators.inference import summarize
from textinfer.operators.revisions import get_current_articles
from textinfer.operators.run_reports import find_pending_articles
from textinfer.partitioning import semi_join
from textinfer.sources.files import scratch_table
from textinfer.sources.results import (
    require_matching_schema,
    rollback_interrupted_append,
    was_appended,
    write_results,
)
from textinfer.sources.tables import SCHEMAS, read_known_table, read_table


@contextmanager
def _assign_prediction_ids(
    waiting: DataFrame, log: DataFrame, run_id: str
) -> Iterator[DataFrame]:
    """Yield ``id, prediction_id`` rows, rehashing prediction IDs that collide in the batch or log."""
    candidates_df = waiting.selectExpr(
        "id", f"xxhash64({literal(run_id)}, id) AS prediction_id"
    )
    with ExitStack() as stack:
        while True:
            ids_df = stack.enter_context(scratch_table(candidates_df))
            logged_ids_df = semi_join(
                log.select("prediction_id"), ids_df, "prediction_id"
            )
            id_counts_df = (
                logged_ids_df.union(ids_df.select("prediction_id"))
                .groupBy("prediction_id")
                .count()
            )
            if id_counts_df.filter("count > 1").isEmpty():
                yield ids_df
                return
            rehash_expr = "if(count > 1, xxhash64(prediction_id, id), prediction_id) AS prediction_id"
            candidates_df = ids_df.join(id_counts_df, "prediction_id").selectExpr(
                "id", rehash_expr
            )


def summarize_backlog(
    spark: SparkSession,
    articles_path: str,
    updates_path: str,
    log_path: str,
    registry_path: str,
    run_id: str,
    *,
    model_name: str = "summarizer",
    stage: str = "Production",
    seed: int = 0,
    exports: str | None = None,
) -> DataFrame:
    """Summarize the articles that lack a usable summary, and append the predictions to the log.

    The log is a plain Parquet directory that other tools may append to between runs. The append
    is idempotent per ``run_id``. Returns the full log.
    """
    rollback_interrupted_append(spark, log_path)
    log_df = read_table(spark, log_path)
    require_matching_schema(
        log_df.schema, StructType.fromDDL(SCHEMAS["prediction_log"]), log_path
    )
    if was_appended(spark, log_path, run_id):
        return log_df
    model = load_registered_summarizer(
        spark, registry_path, model_name, stage, seed, exports
    )
    articles_df = read_known_table(spark, articles_path, "articles")
    updates_df = read_known_table(spark, updates_path, "article_updates")
    with _assign_prediction_ids(
        find_pending_articles(articles_df, updates_df, log_df), log_df, run_id
    ) as ids_df:
        pending_df = get_current_articles(
            semi_join(articles_df, ids_df, "id"), semi_join(updates_df, ids_df, "id")
        )
        predictions_df = summarize(
            pending_df.join(ids_df, "id"), "document", model, "id"
        ).withColumns(
            {
                "run_id": F.lit(run_id),
                "article_id": F.col("id"),
                "logged_at": F.expr(literal(datetime.now(UTC).replace(tzinfo=None))),
                "input_text": F.col("document"),
                "prompt": F.lit(""),
                "response": F.expr("named_struct('summary_text', generated_summary)"),
            }
        )
        return write_results(
            predictions_df.select(log_df.columns), log_path, "append", load_id=run_id
        )
