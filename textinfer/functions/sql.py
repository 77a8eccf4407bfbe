"""Quoting and binding helpers for Spark SQL expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOOKUP_BUCKETS = 128


def identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | date | Iterable | None) -> str:
    """Format a Python value as a SQL literal; an iterable becomes an array."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, date):
        return f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'} '{value}'"
    return f"array({', '.join(map(literal, value))})"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from the given field names and expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def struct_array_literal(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs for use with ``inline``."""
    return f"array({', '.join(map(record, rows))})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches. In the
    argument of a Python UDF, do not use ``name`` inside a nested lambda: Spark cannot plan that.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def look_up(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key`` in a constant mapping, returning null if it is missing.

    Spark map lookups are linear scans, so entries are bucketed by the key's first code point.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(_LOOKUP_BUCKETS)]
    for entry_key, value in sorted(mapping.items()):
        buckets[ord(entry_key[0]) % _LOOKUP_BUCKETS][entry_key] = value
    buckets_json = literal(
        json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    )
    bucket_maps = f"from_json({buckets_json}, 'array<map<string, string>>')"
    return f"try_element_at({bucket_maps}[ascii({key}) % {_LOOKUP_BUCKETS}], {key})"


def apply_to_column(build_expr: Callable[[str], str], column: Column) -> Column:
    """Apply a SQL expression builder to a ``Column``, such as the result of a UDF."""
    lambda_expr = F.expr(f"argument -> {build_expr('argument')}")
    return F.get(F.call_function("transform", F.array(column), lambda_expr), 0)


def parse_exprs(*expressions: str) -> list[Column]:
    """Parse expressions for methods that accept only columns, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]
