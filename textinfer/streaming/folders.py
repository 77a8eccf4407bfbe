"""File sources and sinks for Structured Streaming."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

MAX_BYTES_PER_BATCH = 2**40

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str | StructType,
    file_format: str = "parquet",
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files from a directory recursively, processing backlogs in bounded micro-batches."""
    return spark.readStream.load(
        input_dir,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_to_folder(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append each row to a Parquet sink exactly once, across restarts from the same checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it
    processes all available data and stops.
    """
    return _build_stream_writer(stream, checkpoint, interval).start(
        output, "parquet", partitionBy=partition_by
    )


def apply_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch. It must be idempotent, as restarts replay batches."""
    return (
        _build_stream_writer(stream, checkpoint, interval)
        .foreachBatch(lambda batch, _: batch_fn(batch))
        .start()
    )
