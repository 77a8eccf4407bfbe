import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered, generate_words
from textinfer.llm import queries
from textinfer.llm.decontamination import find_contamination, remove_spans

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("shard_bytes", [1, 1_000_000])
def test_contamination_matches_brute_force(spark, shard_bytes):
    question = generate_words("question", 30)
    texts = [
        " ".join(question),
        " ".join(question[5:20]),
        "One, TWO",
        "b " * 14,
        "?!",
        None,
    ]
    benchmark_items = [
        *zip([9, 10, 11, 12, 13, 14], texts),
        (9, texts[0]),
        (None, "nameless item"),
    ]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            question[:12],
            question[12:],
            "-".join(question[3:16]).upper(),
            question[:13] + generate_words(1, 247),
            question[:13] + generate_words(2, 248),
            generate_words(3, 40_000) + question + ["a", "nameless", "item"],
            "b " * 5000,
        ]
    )
    rows += [rows[10], (None, "one two")]
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, benchmark_items, BENCHMARK_SCHEMA),
        shard_bytes=shard_bytes,
    )
    actual_df = result_df.select(
        F.coalesce("doc_id", F.lit(-99)), "contamination.*"
    ).drop("spans")
    coalesced_rows = [
        (-99 if doc_id is None else doc_id, text) for doc_id, text in rows
    ]
    assert_same_rows(
        actual_df, brute_force.contamination(coalesced_rows, benchmark_items)
    )


def test_spans_are_merged_and_removed_from_text(spark):
    rows = [(1, "é🙂 Red fox; red FOX jumps. So: fox jumps"), (2, "clean"), (3, None)]
    benchmark_df = table(spark, [(1, "red fox"), (2, "fox jumps")], BENCHMARK_SCHEMA)
    result_df = find_contamination(documents(spark, rows), benchmark_df).orderBy(
        "doc_id"
    )
    spans = F.col("contamination.spans")
    assert result_df.select(spans, remove_spans(F.col("text"), spans)).collect() == [
        ([(3, 25), (31, 40)], "é🙂 . So: "),
        ([], "clean"),
        ([], None),
    ]


def test_empty_inputs_have_no_contamination(spark):
    docs = documents(spark, [(1, "some text")])
    benchmark_df = table(spark, [(1, "text")], BENCHMARK_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()
    assert find_contamination(docs, benchmark_df.limit(0)).first().contamination == (
        2,
        0,
        False,
        [],
        [],
    )


def test_query_matches_brute_force_and_evaluates_udf_once(
    spark, small_dir, sample_rows
):
    benchmark_items = zip(
        *pq.read_table(f"{small_dir}/benchmark.parquet").to_pydict().values()
    )
    reference_rows = brute_force.contamination(sample_rows, benchmark_items)
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, n_matched, contaminated, item_ids in reference_rows
    ]
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert_same_rows(result_df.drop("spans"), expected)
    assert (
        get_physical_plan(result_df.filter("contaminated")).count("ArrowEvalPython")
        == 1
    )
