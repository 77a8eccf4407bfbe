"""Extract texts from queued inference requests whose JSON body is a string, list or data frame."""

from pyspark.sql import DataFrame

from textinfer.functions.sql import let, literal

# By default the parser accepts some invalid JSON, and rejects long or deeply nested valid JSON.
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNumLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"""
# Match a JSON string and capture its content. Very long object keys are unused, so not captured.
_LONG_JSON_KEY = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+(?="\s*:)'
_JSON_STRING = rf'"(?:{_LONG_JSON_KEY})?+((?:[^"\\]++|\\.)*+"?)'

# Maximum nesting depth of an item, reached by a data frame cell: object > data array > row.
_ITEM_DEPTH = 3

# With a string schema, from_json returns non-string values as raw JSON, making 17 and "17"
# indistinguishable. Every JSON string gets this prefix, which no other value can start with.
_TEXT = "s"


def _parse_json(json: str, schema: str = "array<string>") -> str:
    return f"from_json({json}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _parse_single_value(json: str) -> str:
    """Parse JSON into a one-element array, or null if the input is not exactly one value.

    The parser ignores trailing content after a complete value, so the input is wrapped in an array
    and followed by a sentinel. The sentinel lacks the string prefix, so a body cannot spoof it.
    """
    envelope = _parse_json(f"""concat('[', {json}, ',"end"]')""")
    is_single_value = "array_size(parts) = 2 AND parts[1] = 'end'"
    return let("parts", envelope, f"if({is_single_value}, slice(parts, 1, 1), NULL)")


def _prune_nested_json(json: str) -> str:
    """Empty all arrays and objects nested beyond ``_ITEM_DEPTH``. Invalid JSON yields null."""
    validation = _parse_json(
        f"""concat('{{"skipped":', {json}, ',"valid":true}}')""", "valid boolean"
    )
    tokens = f"""regexp_extract_all({json}, {literal(_JSON_STRING + r'|[^"\[\]{}]++|.')}, 0)"""
    depth = "state.depth + int(piece IN ('[', '{')) - int(piece IN (']', '}'))"
    output = f"if(least(state.depth, {depth}) > {_ITEM_DEPTH}, state.kept, state.kept || piece)"
    merge = f"(state, piece) -> named_struct('depth', {depth}, 'kept', {output})"
    pruned = f"aggregate({tokens}, named_struct('depth', 0, 'kept', ''), {merge}).kept"
    return f"if({validation}.valid, {pruned}, NULL)"


def _parse_request_body(body: str) -> str:
    """Parse a request body with ``_parse_single_value``, falling back to a pruned copy.

    The parser can skip arbitrarily nested values, but cannot copy them.
    """
    prefixed = f"""regexp_replace({body}, {literal(_JSON_STRING)}, '"{_TEXT}$1')"""
    return f"coalesce({_parse_single_value(prefixed)}, {_parse_single_value(_prune_nested_json(prefixed))})"


def explode_request_items(requests: DataFrame) -> DataFrame:
    """Return one row per request item, with its ``position``, ``form``, ``text`` and ``problem``.

    For a data frame body, the items are the first cell of each ``data`` row. Non-string items are
    flagged ``not_text``. A request with no items produces one row at position -1, flagged
    ``bad_json``, ``bad_form`` or ``no_items``. Only that row retains ``body``, to avoid duplicating
    large payloads per item. All other request columns are preserved on every row.
    """
    frame_rows = f"{_parse_json('_value[0]', f'{_TEXT}data array<string>')}.{_TEXT}data"
    first_cell = f"if(startswith(cells, '['), get({_parse_json('cells')}, 0), NULL)"
    return (
        requests.selectExpr("*", f"{_parse_request_body('body')} AS _value")
        .selectExpr(
            "* EXCEPT (_value)",
            "_value IS NOT NULL AS _is_json",
            "left(_value[0], 1) AS _opening",
            f"""CASE left(_value[0], 1)
                    WHEN '{_TEXT}' THEN _value
                    WHEN '[' THEN {_parse_json("_value[0]")}
                    WHEN '{{' THEN transform({frame_rows}, cells -> {first_cell})
                END AS _items""",
        )
        .selectExpr(
            "* EXCEPT (_opening, body)",
            "if(array_size(_items) > 0, NULL, body) AS body",
            f"""CASE WHEN _items IS NULL THEN NULL
                     WHEN _opening = '{_TEXT}' THEN 'string'
                     WHEN _opening = '[' THEN 'list'
                     ELSE 'frame' END AS _form""",
        )
        .selectExpr(
            "* EXCEPT (_items)", "posexplode_outer(_items) AS (_position, _item)"
        )
        .selectExpr(
            "* EXCEPT (_is_json, _form, _position, _item)",
            "coalesce(_position, -1) AS position",
            "_form AS form",
            f"if(startswith(_item, '{_TEXT}'), substr(_item, 2), NULL) AS text",
            f"""CASE WHEN NOT _is_json THEN 'bad_json'
                     WHEN _form IS NULL THEN 'bad_form'
                     WHEN _position IS NULL THEN 'no_items'
                     WHEN startswith(_item, '{_TEXT}') IS NOT TRUE THEN 'not_text'
                END AS problem""",
        )
    )
