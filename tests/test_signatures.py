import pytest
from pyspark.errors import PySparkException

from tests.helpers import table
from textinfer.models.signature import Field, Signature, SignatureError
from textinfer.operators.rows import select_text
from textinfer.operators.signatures import (
    check_encoder_inputs,
    check_signature,
    get_vocabulary_size,
    infer_signature,
)

SCHEMA = "text string, ids array<int>, tokens array<string>, score double"


def test_inferred_signature_constrains_only_constant_array_lengths(spark):
    examples = table(
        spark, [("a", [1, 2], ["a"], 0.5), ("b", [3, 4], [], None)], SCHEMA
    )
    signature = infer_signature(examples, ["text", "ids"], ["tokens", "score"])

    assert signature == Signature(
        (Field("text", "string"), Field("ids", "array<int>", 2)),
        (Field("tokens", "array<string>"), Field("score", "double")),
    )
    input_df = table(
        spark, [("c", [5]), (None, [5, 6]), ("", [5, 6])], "text string, ids array<int>"
    )
    errors = [
        row.problem for row in check_signature(input_df, signature.inputs).collect()
    ]
    assert errors == ["wrong_length", "missing", None]


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("input_ids array<int>", "'attention_mask' is missing"),
        ("input_ids array<bigint>, attention_mask array<int>", "must be array<int>"),
    ],
)
def test_schema_mismatch_is_rejected(spark, schema, message):
    with pytest.raises(SignatureError, match=message):
        check_encoder_inputs(table(spark, [], schema), 4096)


def test_strict_mode_fails_even_if_problem_column_is_unused(awkward):
    tensors = awkward.table("encoder_inputs")

    assert (
        check_encoder_inputs(
            tensors.filter("example_id < 3"), 4096, strict=True
        ).count()
        == 3
    )
    with pytest.raises(PySparkException, match="breaks the signature"):
        check_encoder_inputs(tensors, 4096, strict=True).count()


def test_vocabulary_with_index_gaps_is_rejected(awkward):
    with pytest.raises(ValueError, match="numbered from 0"):
        get_vocabulary_size(awkward.table("vocab_pieces").filter("piece_index != 7"))


def test_select_text_uses_named_column_or_defaults_to_first(spark):
    df = table(spark, [("a", 1, "b")], "`first.name` string, id int, other string")

    assert select_text(df).columns == ["first.name"]
    assert select_text(df, "other", keep=["id"]).collect() == [("b", 1)]
    with pytest.raises(SignatureError, match="must be string"):
        select_text(df, "id")
