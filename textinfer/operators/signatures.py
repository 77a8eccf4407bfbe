"""Deriving a model's signature from whole tables, and checking rows against one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import (
    parse_exprs,
    identifier,
    literal,
    struct_array_literal,
)
from textinfer.models.encoder import INPUT_LENGTH, input_fields
from textinfer.models.signature import Field, Signature, validate_columns


def _size_expr(name: str, data_type: str) -> str:
    """Elements of an array, code points of a string, otherwise 1; null for a null value."""
    column = identifier(name)
    if data_type.startswith("array"):
        return f"array_size({column})"
    return (
        f"length({column})"
        if data_type == "string"
        else f"if({column} IS NULL, NULL, 1)"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its type, null count and sizes, from one pass over all rows."""
    types = dict(df.dtypes)

    def sizes(size_of: Mapping[str, str], weight: int) -> str:
        rows = (
            {
                "column_name": literal(name),
                "data_type": literal(types[name]),
                "size": size,
                "n": f"{weight}L",
            }
            for name, size in size_of.items()
        )
        return f"inline({struct_array_literal(rows)})"

    measured = df.selectExpr(
        sizes({name: _size_expr(name, types[name]) for name in columns}, 1)
    )
    even_if_empty = df.sparkSession.sql(
        f"SELECT {sizes(dict.fromkeys(columns, 'NULL'), 0)}"
    )
    return (
        measured.union(even_if_empty)
        .groupBy("column_name", "data_type", "size")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("column_name", "data_type")
        .agg(
            *parse_exprs(
                "sum(n) AS total_rows",
                "sum(if(size IS NULL, n, 0)) AS null_rows",
                "min(size) AS min_size",
                "max(size) AS max_size",
                "max_by(size, struct(n, -size)) FILTER (WHERE size IS NOT NULL) AS usual_size",
            )
        )
        .selectExpr(
            "*",
            "(startswith(data_type, 'array') AND min_size = max_size) IS TRUE AS fixed_shape",
        )
    )


def infer_signature(
    df: DataFrame, inputs: Sequence[str], outputs: Sequence[str]
) -> Signature:
    """The signature that all rows of a table of example inputs and outputs share."""
    fields = {
        row.column_name: Field(
            row.column_name, row.data_type, row.max_size if row.fixed_shape else None
        )
        for row in profile_columns(df, [*inputs, *outputs]).collect()
    }
    return Signature(tuple(map(fields.get, inputs)), tuple(map(fields.get, outputs)))


def check_signature(
    df: DataFrame,
    fields: Sequence[Field],
    value_rules: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the first ``problem`` of each row, or null. In strict mode a problem fails the job.

    Rows are checked for ``missing``, ``wrong_length`` and ``null_element``, and then against
    ``value_rules``, which map further problems to the conditions that show them.
    """
    validate_columns(df, fields)
    arrays = [field for field in fields if field.data_type.startswith("array")]
    conditions = {
        "missing": [f"{identifier(field.name)} IS NULL" for field in fields],
        "wrong_length": [
            f"array_size({identifier(field.name)}) != {field.length}"
            for field in arrays
            if field.length is not None
        ],
        "null_element": [
            f"exists({identifier(field.name)}, e -> e IS NULL)" for field in arrays
        ],
    }
    rules = {
        problem: " OR ".join(tests) for problem, tests in conditions.items() if tests
    }
    rules.update(value_rules or {})

    def outcome(problem: str) -> str:
        if strict:
            return f"string(raise_error({literal(f'a row breaks the signature: {problem}')}))"
        return literal(problem)

    cases = " ".join(
        f"WHEN {test} THEN {outcome(problem)}" for problem, test in rules.items()
    )
    checked = df.withColumn("problem", F.expr(f"CASE {cases} END"))
    # The filter drops nothing, but keeps the check alive when no later step selects its column.
    return checked.filter("problem IS NULL") if strict else checked


def get_vocabulary_size(vocabulary: DataFrame) -> int:
    """The size of a vocabulary, whose ids must run from 0 without gaps."""
    size, first, last = vocabulary.selectExpr(
        "count(*)", "min(piece_index)", "max(piece_index)"
    ).first()
    if (first, last) != (0, size - 1):
        raise ValueError(
            f"{size} pieces must be numbered from 0, not from {first} to {last}"
        )
    return size


def check_encoder_inputs(
    df: DataFrame,
    vocabulary_size: int,
    length: int = INPUT_LENGTH,
    strict: bool = False,
) -> DataFrame:
    """``check_signature`` for id and mask tensors, with ``unknown_id`` and ``bad_mask`` added."""
    value_rules = {
        "unknown_id": f"array_min(input_ids) < 0 OR array_max(input_ids) >= {vocabulary_size}",
        "bad_mask": "array_min(attention_mask) < 0 OR array_max(attention_mask) != 1",
    }
    return check_signature(df, input_fields(length), value_rules, strict)
