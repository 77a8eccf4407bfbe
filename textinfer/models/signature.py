"""Model signatures: the declared input and output schemas of a model."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


class SignatureError(ValueError):
    """Raised when a DataFrame's schema does not match the columns a model requires."""


@dataclass(frozen=True)
class Field:
    """A column's name, its Spark type and, for a fixed-shape tensor, its length."""

    name: str
    data_type: str
    length: int | None = None


@dataclass(frozen=True)
class Signature:
    inputs: tuple[Field, ...]
    outputs: tuple[Field, ...]

    @classmethod
    def from_json(cls, data: dict) -> "Signature":
        inputs, outputs = (
            tuple(Field(**field) for field in data[key])
            for key in ("inputs", "outputs")
        )
        return cls(inputs, outputs)


def validate_columns(df: DataFrame, fields: Iterable[Field]) -> None:
    """Raise ``SignatureError`` if a required column is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    for field in fields:
        if field.name not in dtypes:
            raise SignatureError(
                f"column {field.name!r} is missing; found {list(dtypes)}"
            )
        if dtypes[field.name] != field.data_type:
            raise SignatureError(
                f"column {field.name!r} must be {field.data_type}, not {dtypes[field.name]}"
            )


def resolve_text_column(df: DataFrame, name: str | None = None) -> str:
    """Return ``name``, or the first column's name by default, after checking it is a string column."""
    name = name or df.columns[0]
    validate_columns(df, [Field(name, "string")])
    return name
