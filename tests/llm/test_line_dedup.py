import random

import pytest

from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered
from textinfer.llm import queries
from textinfer.llm.line_dedup import CHUNK_CHARS, remove_repeated_lines


def add_typos(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.choice(
            [0, CHUNK_CHARS - 1, CHUNK_CHARS, len(line), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "🙂"])
            + line[position + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, edits):
    rng = random.Random(edits)
    lengths = [
        1,
        2,
        3,
        5,
        9,
        20,
        CHUNK_CHARS - 1,
        CHUNK_CHARS,
        CHUNK_CHARS + 1,
        2 * CHUNK_CHARS,
        2 * CHUNK_CHARS + 1,
    ] * 2
    base_lines = ["".join(rng.choices("abé \r", k=length)) for length in lengths]
    texts = [
        "\n".join(add_typos(rng.choice(base_lines), rng) for _ in range(4))
        for _ in range(40)
    ]
    rows = numbered([*EDGE_CASE_TEXTS, "xyz\n\nyxz\n\nxyz\n", *texts])
    result_df = remove_repeated_lines(documents(spark, rows), max_edits=edits)
    assert_same_rows(result_df, brute_force.dedup_lines_reference(rows, edits))


def test_handles_long_lines_frequent_lines_and_duplicate_rows(spark):
    long_line = "a" * 30_000 + "b" * 30_000
    rows = [
        (1, long_line),
        (1, long_line),
        (2, long_line[:-9] + "c" + long_line[-9:]),
        (3, long_line[:-2] + "cc"),
    ]
    rows += [(None, "no id"), *((n, f"footer\npage {n % 10}") for n in range(10, 1200))]
    expected = [(1, []), (1, []), (2, [0]), (3, []), (10, [])]
    expected += [(n, [0, 1]) for n in range(11, 1200)]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(result_df.select("doc_id", "removed_lines"), expected)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_removes_duplicate_lines(spark, small_dir, sample_rows):
    result_rows = queries.documents_without_repeated_lines(spark, small_dir).collect()
    output_lines = [
        line for row in result_rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_input_lines = {
        line for _, text in sample_rows for line in text.split("\n") if line.strip()
    }
    assert len(result_rows) == len(sample_rows)
    assert (
        len(output_lines) == len(set(output_lines)) > 0.99 * len(distinct_input_lines)
    )
