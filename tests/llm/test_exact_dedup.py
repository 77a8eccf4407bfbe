import hashlib
from itertools import count

from tests.helpers import assert_same_rows, setting, table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, documents, numbered
from textinfer.llm import exact_dedup, queries, queries_sql
from textinfer.llm.cuckoo import CuckooFilter
from textinfer.llm.exact_dedup import DigestIndex, find_exact_duplicates


def digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def get_single_filter(index: DigestIndex) -> CuckooFilter:
    [row] = index.filters.collect()
    return CuckooFilter(row.slots)


def test_groups_duplicates_ignoring_whitespace(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "onetwo",
        "o netwo",
        "one\ttwo",
        "é é",
        "éé  ",
        "x" * 3_000_000,
    ]
    rows = numbered(
        [*texts, "x" * 3_000_000 + "\n", *["busy text"] * 1200, "busy  text"]
    )
    result_df = find_exact_duplicates(documents(spark, [*rows, rows[5], (None, "one")]))
    assert_same_rows(result_df, brute_force.exact_copies([*rows, rows[5]]))


def test_query_matches_brute_force(spark, small_dir, sample_rows):
    result_df = queries.exact_copies(spark, small_dir)
    assert_same_rows(result_df, brute_force.exact_copies(sample_rows))
    assert_matches_sql(result_df, queries_sql.EXACT_COPIES, small_dir, "documents")


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_index_handles_resizing_false_positives_and_deletes(spark, tmp_path):
    first_batch = [(doc_id, f"text{doc_id}") for doc_id in range(60)]
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        DigestIndex.empty(spark).insert(documents(spark, first_batch)).save(
            str(tmp_path)
        )
    index = DigestIndex.load(spark, str(tmp_path))
    initial_filter = get_single_filter(index)
    false_positive = next(
        text for n in count() if digest(text := f"other{n}") in initial_filter
    )
    second_batch = [
        (100, "text 1"),
        (101, false_positive),
        *((n, f"text{n}") for n in range(200, 600)),
    ]

    index = index.insert(documents(spark, second_batch))
    assert len(bytes(get_single_filter(index))) > len(bytes(initial_filter))
    assert_same_rows(
        index.groups(), brute_force.exact_copies(first_batch + second_batch)
    )

    index = index.delete(
        table(spark, [(2,), (100,), (101,), (999,), (None,)], "doc_id bigint")
    )
    remaining_rows = [
        row for row in first_batch + second_batch if row[0] not in (2, 100, 101)
    ]
    updated_filter = get_single_filter(index)
    assert all(digest(text) in updated_filter for _, text in remaining_rows)
    assert digest("text2") not in updated_filter
    assert index.entries.count() == len(remaining_rows)
    assert_same_rows(index.groups(), brute_force.exact_copies(remaining_rows))


def test_index_reshards_when_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 10)
    rows = [(doc_id, f"text {doc_id % 170}") for doc_id in range(200)]
    small_index = DigestIndex.empty(spark).insert(documents(spark, rows[:20]))
    large_index = small_index.insert(documents(spark, rows[20:]))
    assert large_index.shards > small_index.shards
    assert_same_rows(large_index.groups(), brute_force.exact_copies(rows))
