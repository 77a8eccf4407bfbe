import pytest

from tests.helpers import assert_same_rows, setting
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    edited,
    numbered,
    generate_words,
)
from textinfer.llm import queries, queries_sql
from textinfer.llm.substring_dedup import remove_repeated_spans


@pytest.mark.parametrize(("window", "batch_rows"), [(1, 1000), (4, 1), (20, 7)])
def test_removed_words_match_brute_force(spark, window, batch_rows):
    passage = generate_words("passage", 80)
    long_passage = generate_words("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 300,
        "a b c " * 9,
        long_passage + long_passage[:50],
        "\n\t".join(passage),
    ]
    for seed in range(30):
        shared_span = generate_words(f"own{seed}", window - 1 + seed % 3)
        texts += [
            generate_words(seed, seed) + shared_span,
            shared_span + generate_words(-seed, seed),
            generate_words(seed, 200, vocabulary=2),
        ]
        texts += [edited(passage, seed, seed % 4)]
    rows = numbered(texts)
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        result_df = remove_repeated_spans(documents(spark, rows), window=window)
        assert_same_rows(
            result_df.drop("spans"),
            brute_force.dedup_substrings_reference(rows, window),
        )


def test_reports_spans_and_handles_duplicate_doc_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c y b c A b"),
        (2, "z"),
        (None, "a b"),
    ]
    assert_same_rows(
        remove_repeated_spans(documents(spark, rows), window=2),
        [
            (1, 3, 0, "a b c", []),
            (1, 3, 0, "a b c", []),
            (2, 9, 5, "x y A b", [(1, 4), (5, 7)]),
            (2, 1, 0, "z", [(1, 4), (5, 7)]),
        ],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir, sample_rows):
    expected = [
        (*fields, brute_force.sha256(deduplicated_text))
        for *fields, deduplicated_text in brute_force.dedup_substrings_reference(
            sample_rows
        )
    ]
    result_df = queries.repeated_passages(spark, small_dir)
    assert_same_rows(result_df.drop("spans"), expected)
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES, small_dir, "documents")
