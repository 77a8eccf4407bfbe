"""Select, deduplicate and sample model inputs, and append model results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from textinfer.functions.sql import identifier
from textinfer.models.signature import resolve_text_column
from textinfer.partitioning import MAX_BROADCAST_KEY_BYTES


def select_text(
    df: DataFrame, column: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the input text column (the first by default), followed by the ``keep`` columns."""
    return df.selectExpr(*map(identifier, [resolve_text_column(df, column), *keep]))


def with_result(df: DataFrame, name: str, result: Column) -> DataFrame:
    """Append a model result like ``withColumn``, ensuring that it is evaluated only once.

    The optimizer inlines a regular column's expression at every use in downstream filters and UDF
    projections. Wrapping it in a generator prevents this while still allowing predicate pushdown
    on other columns.
    """
    return df.withColumn(name, F.explode(F.array(result)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a model's result struct as top-level columns."""
    return with_result(df, "_fields", struct).selectExpr(
        "* EXCEPT (_fields)", "_fields.*"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Duplicates are dropped map-side before the shuffle, so hot keys do not cause skew.
    """
    return df.dropDuplicates([key])


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Drop tweets with null text and deduplicate by ``tweet_id``."""
    return deduplicate_by_key(tweets.filter("text IS NOT NULL"), "tweet_id")


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Take ``n`` arbitrary rows and repartition, so downstream inference runs only on those."""
    return df.limit(n).repartition(
        max(1, min(n, df.sparkSession.sparkContext.defaultParallelism))
    )


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in an order, numbered from 0 as ``position`` once they are chosen."""
    columns = [identifier(column) for column in order_by]
    position = f"row_number() OVER (ORDER BY {', '.join(columns)}) - 1 AS position"
    return df.orderBy(*columns).limit(n).selectExpr(position, "*")


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Sample ``n`` keys uniformly and return one row per key.

    The sample depends only on the seed and the keys. Sampling shuffles only the key column; the
    remaining columns are then fetched with a semi join.
    """
    key_hash = F.expr(f"xxhash64({seed}L, {identifier(key)})")
    keys_df = df.select(key).distinct().orderBy(key_hash, key).limit(n)
    if (
        isinstance(keys_df.schema[0].dataType, IntegralType)
        and 8 * n <= MAX_BROADCAST_KEY_BYTES
    ):
        keys_df = F.broadcast(keys_df)
    return deduplicate_by_key(df.join(keys_df, key, "left_semi"), key)
