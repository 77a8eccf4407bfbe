"""Reading documents in bounded slices, and keeping the results of steps in the shared folder."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textinfer.functions.sql import parse_exprs, identifier
from textinfer.llm.words import sizes_to_offsets, find_run_starts
from textinfer.models.sharing import ship_package
from textinfer.partitioning import (
    MEGABYTE,
    lookup_join,
    repartition_if_small,
    semi_join,
    anti_join,
)
from textinfer.session import work_folder
from textinfer.sources.files import temp_folder

# Working arrays are some tens of times the size of their text.
SLICE_BYTES = MEGABYTE

# A stored step releases its shuffle files at once, and hands Python its texts in small batches.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * MEGABYTE),
}

type Columns = list[pa.Array | np.ndarray | list]


def column(name: str) -> Column:
    """A column by its plain name, dots and backticks included."""
    return F.col(identifier(name))


def make_temp_column_name() -> str:
    """A name for a working column that no column of the caller has."""
    return f"verdict_{uuid.uuid4().hex}"


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id; nothing could refer to the others."""
    return docs.select(
        column(key).cast("bigint").alias("doc_id"),
        column(text).cast("string").alias("text"),
    ).where("doc_id IS NOT NULL")


def _iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows whose texts start within ``size`` bytes. A text is never cut."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = find_run_starts(offsets // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def ddl_to_arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def empty_table(spark: SparkSession, fields: str) -> DataFrame:
    return spark.createDataFrame(ddl_to_arrow_schema(fields).empty_table(), fields)


def add_struct_column(
    docs: DataFrame,
    text: str,
    output: str,
    describe: Callable[[pa.Array], Columns],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the struct column ``output``, which ``describe`` makes from UTF-8 texts."""
    ship_package(docs.sparkSession)
    schema = ddl_to_arrow_schema(fields)

    def by_slice(texts: pa.Array) -> pa.Array:
        parts = (describe(texts[rows]) for rows in _iter_slices(texts, slice_bytes))
        return pa.concat_arrays(
            pa.record_batch(part, schema).to_struct_array() for part in parts
        )

    by_slice.__name__ = describe.__name__
    # Spark would run a deterministic function a second time for a filter on its result.
    once = F.arrow_udf(by_slice, fields).asNondeterministic()
    return repartition_if_small(docs).withColumn(
        output, once(column(text).cast("string").cast("binary"))
    )


def map_slices(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that ``function`` makes of each slice of a table. ``text`` arrives as UTF-8."""
    ship_package(docs.sparkSession)
    schema = ddl_to_arrow_schema(fields)

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(function(batch[rows]), schema)

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        by_slice, fields
    )


def shuffle_hash_join(
    docs: DataFrame, facts: DataFrame, on: str, how: str
) -> DataFrame:
    """Join a few columns to whole documents, without sorting the texts or broadcasting."""
    return docs.join(facts.hint("shuffle_hash"), on, how)


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    row_id: str = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Give each row its group's row. Busy keys are salted, and the groups are never broadcast."""
    return lookup_join(rows, groups, key, row_id, how, max_broadcast_bytes=-1)


def select_retained_docs(docs: DataFrame, verdicts: DataFrame, stays: str) -> DataFrame:
    """One row for each ``doc_id`` that ``stays`` by the verdicts, which have a row per input row.

    Only the ids that go or repeat are joined, so the documents are shuffled only if those are many.
    Of different rows with one id the longest text stays. Rows without an id go.
    """
    totals = verdicts.groupBy("doc_id").agg(
        *parse_exprs(f"bool_or({stays}) stays", "count(*) copies")
    )
    special = materialize_result(totals.where("NOT stays OR copies > 1"), "verdicts")
    columns = list(map(column, docs.columns))
    plain = anti_join(docs.where("doc_id IS NOT NULL"), special, "doc_id").select(
        columns
    )
    if special.where("stays").isEmpty():
        return plain
    longest = F.max_by(F.struct(columns), F.struct(F.length("text"), "text")).alias(
        "row"
    )
    repeated = (
        semi_join(docs, special.where("stays"), "doc_id").groupBy("doc_id").agg(longest)
    )
    return plain.union(repeated.select("row.*"))


@contextmanager
def _apply_step_conf(spark: SparkSession) -> Iterator[None]:
    """Apply those of ``_STEP_SETTINGS`` that the session has not set itself."""
    unset = [name for name in _STEP_SPARK_CONF if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, _STEP_SPARK_CONF[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


@dataclass(frozen=True)
class Workspace:
    """A shared folder for the results of steps, which no lost executor takes along."""

    folder: str

    def store(self, rows: DataFrame) -> DataFrame:
        """Compute rows once and read them back."""
        spark = rows.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with _apply_step_conf(spark):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Workspace]:
    """A workspace that is removed afterwards."""
    with temp_folder(spark) as folder:
        yield Workspace(folder)


def materialize_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Store rows that an operator's result goes on reading."""
    return Workspace(work_folder(rows.sparkSession, purpose)).store(rows)
