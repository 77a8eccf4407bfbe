import random

import pytest

from tests.helpers import assert_same_rows, table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    edited,
    numbered,
    generate_words,
)
from textinfer.llm import jaccard_join, queries, queries_sql
from textinfer.llm.components import connected_components
from textinfer.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from textinfer.llm.tables import scratch_space


def make_near_duplicate_rows():
    """Build variants above and below the threshold, a transitive chain and boilerplate-heavy texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 50,
        "a " * 9,
        "A b " * 30,
        "b a " * 7,
    ]
    for seed in range(25):
        base = generate_words(seed, 4 + 6 * seed)
        texts += [
            base,
            base[1:],
            base[: 9 * len(base) // 10],
            edited(base, seed, 1 + seed // 10),
        ]
    popular = generate_words("popular", 100)
    chain = generate_words("chain", 160)
    footer = generate_words("footer", 60)
    texts += [edited(popular, seed, seed % 4) for seed in range(90)]
    texts += [chain[start : start + 80] for start in range(0, 80, 4)]
    texts += [generate_words(seed, 2 + seed % 12) + footer for seed in range(100, 150)]
    return numbered(texts)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_DOCS", 4)


def test_components_are_exact_when_groups_span_many_tiles(spark, small_tiles):
    long_doc = generate_words("long", 30_000)
    rows = [
        *make_near_duplicate_rows(),
        (10**15, " ".join(long_doc)),
        (-(10**15), " ".join(long_doc[900:])),
    ]
    result_df = find_near_duplicates(
        documents(spark, [*rows, rows[30], (None, rows[30][1])])
    )
    assert_same_rows(
        result_df.drop("class_id"),
        brute_force.near_duplicates([*rows, rows[30]], 5, 0.8),
    )


def test_finds_all_similar_pairs_between_equivalence_classes(spark, small_tiles):
    rows = make_near_duplicate_rows()
    classes_df, pairs_df = find_similar_pairs(
        documents(spark, rows), shingle_words=3, threshold=0.9
    )
    similarities = brute_force.similar_pairs(rows, 3, 0.9)
    class_ids = brute_force.find_components(
        dict(rows), [pair for pair in similarities if similarities[pair] == 1]
    )
    assert_same_rows(classes_df.select("doc_id", "class_id"), class_ids.items())
    expected_pairs = [
        (a, b, similarities[a, b])
        for a, b in similarities
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert 0.9 in similarities.values()
    assert_same_rows(pairs_df, expected_pairs)


def test_query_matches_brute_force(spark, small_dir, sample_rows):
    result_df = queries.near_duplicate_components(spark, small_dir)
    assert_same_rows(
        result_df.drop("class_id"), brute_force.near_duplicates(sample_rows, 3, 0.9)
    )
    assert_matches_sql(
        result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, small_dir, "documents"
    )


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_sketches(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, []), threshold=0.2)


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(100, 1300)),
        (50, 50),
    ]
    component_ids = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_space(spark) as scratch:
        result_df = connected_components(
            table(spark, edges, "a bigint, b bigint"), scratch
        )
        assert_same_rows(
            result_df, [pair for pair in component_ids.items() if pair[0] != pair[1]]
        )
