"""Helpers for generating synthetic documents and comparing results with reference SQL queries."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import assert_same_rows, table

# Names that the operators use internally for columns and lambda arguments.
CONFLICTING_COLUMN_NAMES = """key salt digest entry size count first end spans lines place line label group chunk
    version start block row stays kept component_id class_id language contamination tokens
    licenses words pieces p n x a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "one two",
    "no break spaces\x1c\x85 stay inside words",
    "\x00 nul \x00\x00 and 🙂 É é İ ß",
    "123 ... !!!",
]


def generate_words(seed: object, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(words: Sequence[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random positions replaced by new words."""
    result = list(words)
    for i in random.Random(str(seed)).sample(
        range(len(words)), min(num_edits, len(words))
    ):
        result[i] = f"new{seed}x{i}"
    return result


def numbered(
    texts: Iterable[str | Sequence[str] | None],
) -> list[tuple[int, str | None]]:
    """Build ``(doc_id, text)`` rows from texts or word lists, with random, possibly negative ids."""
    joined = [
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    ]
    return list(
        zip(random.Random(0).sample(range(-50, 10 * len(joined)), len(joined)), joined)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return table(spark, rows, schema).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(query).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, result_df.sparkSession.createDataFrame(expected))
