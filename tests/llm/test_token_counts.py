import base64
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from textinfer.llm import queries
from textinfer.llm.token_counts import (
    UNKNOWN_STATE,
    PieceCounter,
    count_tokens,
    read_vocabulary,
)


def greedy(word: bytes, pieces: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        if not (
            match_length := next(
                (n for n in range(len(remaining), 0, -1) if remaining[:n] in pieces), 0
            )
        ):
            return UNKNOWN_STATE
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,5}", fullmatch=True), min_size=4, max_size=25),
    st.lists(st.from_regex(rb"[ab]{1,14}", fullmatch=True), min_size=5, max_size=10),
)
def test_piece_counter_matches_greedy_tokenization(pieces, words):
    counter = PieceCounter(pieces)
    assert [counter.count(word) for word in words] == [
        greedy(word, pieces) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocabulary = [
        "[UNK]",
        "one",
        "on",
        "t",
        "un",
        "##w",
        "##wo",
        "##e",
        "##able",
        "##a",
        "é",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary))
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocabulary)},
        unk_token="[UNK]",
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "unable unabl twoe oneaable"]),
        (3, "one"),
        (None, "t"),
    ]
    expected = []
    for doc_id, text in rows:
        words = brute_force.words(text)
        tokens = [token.value for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(tokens), tokens.count("[UNK]")))
    pieces = read_vocabulary(spark, str(tmp_path / "vocab.txt"))
    result_df = count_tokens(
        documents(spark, [*rows, (99, "t" + "a" * 1_000_000)]), pieces
    )
    assert_same_rows(
        result_df.select("doc_id", "tokens.*"), [*expected, (99, 1, 1_000_001, 0)]
    )
    assert count_tokens(documents(spark, []), pieces).isEmpty()


def test_tiktoken_rank_files_are_read_as_bytes(spark, tmp_path):
    (tmp_path / "a.tiktoken").write_bytes(base64.b64encode(b" \xff") + b" 0\n")
    assert read_vocabulary(spark, str(tmp_path / "a.tiktoken")) == [b" \xff"]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary"
)
def test_query_matches_greedy_tokenization(spark, small_dir, sample_rows):
    pieces = set(
        read_vocabulary(
            spark, f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
        )
    )
    expected = []
    for doc_id, text in sample_rows:
        counts = [greedy(word.encode(), pieces) for word in brute_force.words(text)]
        num_unknown = counts.count(UNKNOWN_STATE)
        expected.append((doc_id, len(counts), sum(counts) + num_unknown, num_unknown))
    assert_same_rows(queries.document_token_counts(spark, small_dir), expected)
