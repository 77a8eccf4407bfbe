"""Resolve article state from a change feed of new, revised and withdrawn articles.

Updates are deduplicated with aggregate functions, which use map-side partial aggregation. A hot
key, such as a frequently updated live article, therefore shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPDATE_STRUCT = "struct(update_id, edited_at, withdrawn, document)"


def articles_to_updates(articles: DataFrame) -> DataFrame:
    """Convert articles to the update schema, as baseline rows that sort before any real update."""
    return articles.selectExpr(
        "id",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS edited_at",
        "false AS withdrawn",
        "document",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each article's latest update by ``edited_at``, with ties to the highest update ID."""
    latest = F.expr(f"max_by({_UPDATE_STRUCT}, struct(edited_at, update_id)) AS winner")
    return updates.groupBy("id").agg(latest).selectExpr("id", "winner.*")


def get_first_arrivals(updates: DataFrame) -> DataFrame:
    """Return each article's earliest update by ``received_at``, excluding withdrawals."""
    earliest = F.expr(
        f"min_by({_UPDATE_STRUCT}, struct(received_at, update_id)) AS first"
    )
    return (
        updates.filter("NOT withdrawn")
        .groupBy("id")
        .agg(earliest)
        .selectExpr("id", "first.*")
    )


def get_current_articles(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current ``id``, ``update_id`` and ``document`` of each non-withdrawn article."""
    history = articles_to_updates(articles).unionByName(
        updates, allowMissingColumns=True
    )
    return (
        get_latest_updates(history)
        .filter("NOT withdrawn")
        .select("id", "update_id", "document")
    )
