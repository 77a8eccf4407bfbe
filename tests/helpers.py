"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textinfer.sources.tables import SCHEMAS, table_path

TOLERANCE = 1e-11


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate_expression(
    spark: SparkSession, expression: str, values: Sequence, data_type: str = "string"
):
    """Evaluate a SQL expression over the ``value`` column and return the results in input order."""
    df = table(spark, enumerate(values), f"place int, value {data_type}").repartition(2)
    return [row[1] for row in sorted(df.selectExpr("place", expression).collect())]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.read_parquet(path).create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, f"{value + 0.0:.7f}"
    return (0, "") if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left!r:.600} != {right!r:.600}"


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of input records its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    num_completed_stages = sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions the status store evicts skipped stages first, even recent ones. They read no
    # records, so they are safe to ignore.
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    assert (
        len(executed_stages) >= num_completed_stages
    ), "a stage that ran is no longer on record"
    return sum(
        status_store.lastStageAttempt(info.stageId).inputRecords()
        for info in executed_stages
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_optimized_plan(df: DataFrame) -> str:
    """Return the optimized logical plan, which, unlike the physical plan, shows every expression."""
    return df._jdf.queryExecution().optimizedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
