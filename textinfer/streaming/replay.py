"""Replay a stored table through an incremental job, for backfills or restart testing."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textinfer.functions.sql import literal
from textinfer.partitioning import repartition_if_small
from textinfer.sources import files
from textinfer.streaming.folders import read_file_stream


def split_by_arrival_time(df: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split a DataFrame into batches covering equal ``received_at`` intervals, earliest first."""
    min_ts, max_ts = df.selectExpr("min(received_at)", "max(received_at)").first()
    if min_ts is None:
        return []
    boundaries = [
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
    ]
    predicates = [
        "true",
        *(f"received_at > {literal(boundary)}" for boundary in boundaries),
        "false",
    ]
    return [df.filter(f"{start} AND NOT {end}") for start, end in pairwise(predicates)]


def replay_as_stream(
    df: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows, unchanged, through the query started by ``start_query(stream, checkpoint)``.

    Rows are assigned to batches round-robin, so they arrive out of order and duplicates can land
    in different batches. For each batch, the query restarts from its checkpoint and runs until all
    available data is processed.
    """
    spark = df.sparkSession
    batched_df = repartition_if_small(df).withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    with files.temp_folder(spark) as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        batched_df.write.parquet(staging_dir, partitionBy="delivery")
        files.make_folder(spark, input_dir)
        stream = read_file_stream(spark, input_dir, df.schema)
        for batch_index in range(num_batches):
            source, target = (
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/{batch_index}",
            )
            if files.exists(spark, source):
                files.move(spark, source, target)
            else:
                df.limit(0).write.parquet(target)
            start_query(stream, f"{temp_dir}/checkpoint").awaitTermination()
