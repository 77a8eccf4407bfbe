"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textinfer.plans import (
    encoding,
    normalization,
    run_reports,
    scoring,
    streams,
    summaries,
    topic_reports,
)
from textinfer.sources.results import write_results

_MODULES = (
    summaries,
    run_reports,
    normalization,
    encoding,
    scoring,
    topic_reports,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output_path: str | None = None
) -> None:
    """Run a named query and write the result to ``output_path``, or show its first rows."""
    if name not in QUERIES:
        raise LookupError(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    if output_path:
        write_results(result_df, output_path)
    else:
        result_df.show(truncate=60)
