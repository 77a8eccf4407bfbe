import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, setting
from tests.llm import brute_force
from tests.llm.corpus import documents
from textinfer.llm import mixing, queries
from textinfer.llm.mixing import (
    mix_sources,
    permute_index,
    weights_by_name,
    round_robin_weights,
)

SCHEMA = "doc_id bigint, source string, text string"
SOURCES = ["B", "a", "busy", "empty", "￿", "🙂", None]
MIX_SETTINGS = {"volume": 1.5, "block_words": 16, "shard_blocks": 100}


def make_labelled_text(doc_id: int, num_words: int) -> str:
    return "\n ".join(f"{doc_id}:{position}" for position in range(num_words))


ROWS = [
    *(
        (n, SOURCES[n % 7], make_labelled_text(n, n % 41))
        for n in range(200)
        if n % 7 != 3
    ),
    *((n, "busy", make_labelled_text(n, 30)) for n in range(200, 300)),
    (300, "a", make_labelled_text(300, 3000)),
    (301, "empty", None),
]


@pytest.fixture(scope="module")
def mixture(spark):
    docs_df = documents(spark, [*ROWS, ROWS[8], (None, "a", "no id")], SCHEMA)
    return mix_sources(docs_df, round_robin_weights(5, 2, 1), **MIX_SETTINGS)


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().collect()


def test_every_source_meets_target_word_count(usage):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, source, text in ROWS:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_source_targets(
        source_sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5, 2
    )
    assert sorted(row.doc_id for row in usage) == [row[0] for row in ROWS]
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.target // max(row.source_size, 1) * row.size
            <= row.taken
            <= 2 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 for source in SOURCES
    )


def test_block_contents_match_usage_counts(mixture, usage):
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 2
    assert words_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert all(len(block.text.split()) == block.n_words <= 16 for block in blocks)
    assert (
        max(Counter(block.source for block in blocks if block.n_words < 16).values())
        <= 2
    )
    overall_share = sum(block.source == "a" for block in blocks) / len(blocks)
    for shard in {block.shard for block in blocks}:
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.slot for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert (
            abs(
                sum(block.source == "a" for block in shard_blocks) / len(shard_blocks)
                - overall_share
            )
            < 0.2
        )
    assert "Python" not in get_physical_plan(mixture.blocks())


def test_slots_are_never_broadcast(spark, mixture):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1g"):
        assert re.search(
            r"SortMergeJoin \[source_no#\d+, block", get_physical_plan(mixture.usage())
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mixture):
    docs_df = documents(spark, reversed(ROWS), SCHEMA).repartition(3)
    assert_same_rows(
        mix_sources(docs_df, round_robin_weights(5, 2, 1), **MIX_SETTINGS).pieces,
        mixture.pieces,
    )


def test_volume_above_epoch_caps_samples_only_weighted_sources(spark):
    docs_df = documents(
        spark, [(1, "a", "x y z"), (2, "b", "x y"), (3, None, "x")], SCHEMA
    )
    result = mix_sources(
        docs_df, weights_by_name({"a": 1, None: 9}), volume=50, max_epochs=3
    )
    assert_same_rows(result.usage().select("doc_id", "taken"), [(1, 9), (2, 0), (3, 3)])


def test_permutations_are_bijective_and_depend_on_key(spark):
    sizes_df = spark.sql("SELECT explode(array(1, 2, 7, 64, 101)) AS n")
    permutation_exprs = (
        f"transform(sequence(0, n - 1), i -> {permute_index('i', 'n', key)})"
        for key in "12"
    )
    for size, first, second in sizes_df.selectExpr("n", *permutation_exprs).collect():
        assert sorted(first) == sorted(second) == list(range(size))
        assert size < 7 or sorted(first) != first != second


def test_empty_input_returns_empty_mix(spark):
    result = queries.build_training_mix(documents(spark, [], SCHEMA))
    assert result.usage().isEmpty() and result.blocks().isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(documents(spark, ROWS, SCHEMA), F.lit(1))
