import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import assert_same_rows, evaluate_expression, table
from textinfer.functions.encoding import pad_and_mask, truncate_ids
from textinfer.jobs.tweets import build_batches
from textinfer.models.tokenizer import (
    SpecialTokenIds,
    BytePairEncoder,
    Tokenizer,
    to_tensors,
)
from textinfer.operators.encoding import encode_fixed_length, with_subword_ids
from textinfer.operators.examples import shuffle_batches
from textinfer.plans import encoding
from textinfer.sources.tables import table_path


@pytest.fixture(scope="module")
def pair_merges(small_dir):
    return BytePairEncoder(pq.read_table(table_path(small_dir, "vocab_pieces")))


def rank_correlation(left, right) -> float:
    return np.corrcoef(np.argsort(np.argsort(left)), np.argsort(np.argsort(right)))[
        0, 1
    ]


def test_truncation_preserves_special_tokens_and_padding_is_masked(spark):
    ids = [[], [7, 1], [7, 8, 9, 10], [7, 8, 9, 10, 11], None]
    encoded = evaluate_expression(
        spark, pad_and_mask(truncate_ids("value", 6, 0, 2), 6, 1), ids, "array<int>"
    )
    assert list(map(tuple, encoded)) == [
        ([0, 2, 1, 1, 1, 1], [1, 1, 0, 0, 0, 0]),
        ([0, 7, 1, 2, 1, 1], [1, 1, 1, 1, 0, 0]),
        ([0, 7, 8, 9, 10, 2], [1] * 6),
        ([0, 7, 8, 9, 10, 2], [1] * 6),
        (None, None),
    ]


def test_rejects_max_length_too_short_for_special_tokens():
    with pytest.raises(ValueError, match="no room"):
        truncate_ids("ids", 1, 0, 2)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("theoua.</w>é😢 \n\xa0", max_size=60), max_size=6))
def test_bpe_matches_reference_implementation(pair_merges, slow_model, texts):
    expected = [None if text is None else slow_model.ids(text) for text in texts]
    batch = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert pair_merges(batch).to_pylist() == expected

    ids, mask = to_tensors(pair_merges, batch.drop_null(), SpecialTokenIds(), 8)
    unpadded_ids = [
        [0, *token_ids[:6], 2] for token_ids in expected if token_ids is not None
    ]
    assert ids.tolist() == [row + [1] * (8 - len(row)) for row in unpadded_ids]
    assert mask.sum(axis=1).tolist() == list(map(len, unpadded_ids))


def test_bpe_ignores_incomplete_merge_rules():
    vocabulary = pa.table(
        {
            "piece": ["<unk>", "a", "b</w>", "ab</w>"],
            "piece_index": [3, 4, 5, 6],
            "left_piece": [None, None, None, "a"],
            "right_piece": [None, None, None, "b</w>"],
            "merge_rank": pa.nulls(4, pa.int64()),
        }
    )
    assert BytePairEncoder(vocabulary)(pa.array(["ab ??"])).to_pylist() == [
        [4, 5, 3, 3]
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public tokenizer files"
)
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_tokenizer_from_file_matches_reference_library(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".json"):
        reference = tokenizers.Tokenizer.from_file(path)
        expected = {
            text: reference.encode(text, add_special_tokens=False).ids
            for text in EDGE_CASE_TEXTS[1:]
        }
    else:
        reference = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = {text: reference.encode(text) for text in EDGE_CASE_TEXTS[1:]}
    tokenizer = Tokenizer.from_file(spark, path, SpecialTokenIds(begin=1, pad=2, end=2))
    texts_df = table(spark, zip(EDGE_CASE_TEXTS), "text string")

    assert dict(with_subword_ids(texts_df, None, tokenizer).collect()) == {
        None: None,
        **expected,
    }
    empty_text_row = encode_fixed_length(
        texts_df.filter("text = ''"), None, tokenizer, 4
    ).first()
    assert (empty_text_row.input_ids, empty_text_row.attention_mask) == (
        [1, 2, 2, 2],
        [1, 1, 0, 0],
    )


def test_each_epoch_is_an_independent_permutation_in_full_batches(spark):
    rows = shuffle_batches(spark.range(2010), "id", batch_size=32, epochs=3).collect()
    positions = np.zeros((3, 2010), int)
    for row in rows:
        assert 0 <= row.slot < 32 and row.batches == 63
        positions[row.epoch, row.id] = 32 * row.batch_id + row.slot

    assert len(rows) == positions.size
    for epoch, permutation in enumerate(positions):
        assert sorted(permutation) == list(range(2010))
        assert abs(rank_correlation(permutation, range(2010))) < 0.1
        assert abs(rank_correlation(permutation, positions[epoch - 1])) < 0.1


def test_shuffle_depends_on_seed_but_not_input_order(spark):
    reordered_df = table(
        spark, zip(random.Random(0).sample(range(300), 300)), "id bigint"
    )
    baseline_rows = set(shuffle_batches(spark.range(300), "id", 7, seed=5).collect())

    assert (
        set(shuffle_batches(reordered_df.repartition(5), "id", 7, seed=5).collect())
        == baseline_rows
    )
    assert (
        set(shuffle_batches(reordered_df, "id", 7, seed=6).collect()) != baseline_rows
    )


def test_shuffle_batches_query_includes_malformed_rows(spark, awkward_dir, empty_dir):
    rows = encoding.shuffle_batches(spark, awkward_dir).collect()
    expected_positions = {
        (epoch, position) for epoch in range(3) for position in range(28)
    }

    assert len(rows) == len(expected_positions)
    assert {(row.epoch, row.example_id) for row in rows} == expected_positions
    assert {
        (row.epoch, 32 * row.batch_id + row.slot) for row in rows
    } == expected_positions
    assert encoding.shuffle_batches(spark, empty_dir).count() == 0


def test_labelled_batches_keep_encodings_aligned_with_labels(spark, awkward_dir):
    encoded_df = encoding.encode_fixed_length(spark, awkward_dir).dropna().distinct()
    expected_df = encoded_df.join(
        encoding.attach_labels(spark, awkward_dir), "tweet_id"
    )
    batches_df = encoding.build_labelled_batches(spark, awkward_dir)

    assert_same_rows(batches_df.drop("batch_id"), expected_df.drop("truncated", "text"))
    assert sorted(row.batch_id for row in batches_df.collect()) == list(
        range(batches_df.count())
    )


def test_build_batches_without_label_table(spark, awkward, tmp_path):
    paths = map(awkward.path, ("tweets", "vocab_pieces", "emoji_names"))
    rows = build_batches(
        spark, *paths, str(tmp_path), batch_size=16, max_length=10
    ).collect()

    assert {(row.labels, row.has_label, len(row.input_ids)) for row in rows} == {
        (0, False, 10)
    }
    assert np.bincount([row.batch_id for row in rows]).tolist() == [16, 16, 16, 12]
