"""Tests for queued scoring requests. Bodies are synthetic, and many are deliberately malformed."""

import json
import random

from tests.awkward_tables import REQUEST_BODIES
from tests.helpers import assert_same_rows, table
from textinfer.jobs.topics import answer_requests
from textinfer.operators.requests import explode_request_items
from textinfer.sources.tables import read_table


def parse_expected_items(body: str | None) -> list[tuple]:
    try:
        payload = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return [(-1, None, None, "bad_json")]
    match payload:
        case str():
            form, items = "string", [payload]
        case list():
            form, items = "list", payload
        case {"data": list(rows)}:
            form, items = "frame", [
                row[0] if isinstance(row, list) and row else 0 for row in rows
            ]
        case _:
            return [(-1, None, None, "bad_form")]
    return [
        (
            (position, form, item, None)
            if isinstance(item, str)
            else (position, form, None, "not_text")
        )
        for position, item in enumerate(items)
    ] or [(-1, form, None, "no_items")]


def generate_corrupted_bodies(count: int) -> list[str]:
    valid_bodies = [
        '"a \\"b\\" \\\\ \\u00e9"',
        '["a", 1.5e3, null, ["s"], {"k": "v"}, "s"]',
        '{"columns": ["t"], "data": [["a", -1], [true], [], "x"]}',
        '{"d\\u0061ta": [["first"]], "data": [["last"]]}',
    ]
    noise = [*"[]{}\",:'\\ \n\t\x0c\xa0/0-.e", "NaN", "Infinity", '"end"', ""]
    rng, bodies = random.Random(2), []
    for _ in range(count):
        body = rng.choice(valid_bodies)
        for _ in range(rng.randint(0, 2)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset] + rng.choice(noise) + body[offset + rng.randint(0, 3) :]
            )
        bodies.append(body)
    return bodies


def test_bodies_are_parsed_as_strict_json(spark):
    bodies = [*REQUEST_BODIES, *generate_corrupted_bodies(20_000)]
    items_df = explode_request_items(
        table(spark, enumerate(bodies), "id int, body string").repartition(4)
    )
    expected = [
        (n, *item)
        for n, body in enumerate(bodies)
        for item in parse_expected_items(body)
    ]
    assert_same_rows(items_df.drop("body"), expected)


def test_oversized_item_does_not_affect_other_items(spark):
    nested_array = "[" * 1001 + "]" * 1001
    items = [
        "9" * 1001,
        "-0." + "1" * 5000,
        nested_array,
        '{"a":' * 3000 + "1" + "}" * 3000,
    ]
    items.append(f'{{"{"k" * 60_000}": 1}}')
    bodies = [
        f'["a", {item}]'
        for item in [*items, "0" * 1001, nested_array.replace("[]", "[,]")]
    ]
    items_df = explode_request_items(
        table(spark, enumerate(bodies), "id int, body string")
    )
    valid_body_items = [(0, "a", None), (1, None, "not_text")]
    assert_same_rows(
        items_df.select("id", "position", "text", "problem"),
        [(n, *item) for n in range(5) for item in valid_body_items]
        + [(n, -1, None, "bad_json") for n in (5, 6)],
    )


def test_invalid_requests_and_items_are_quarantined(
    spark, awkward, topic_model, tmp_path
):
    requests = awkward.table("scoring_requests")
    quarantine_path = str(tmp_path / "quarantine")
    responses = answer_requests(
        requests, topic_model, str(tmp_path / "answers"), quarantine_path
    )

    items = [
        (n, body, *item)
        for n, body in enumerate(REQUEST_BODIES)
        for item in parse_expected_items(body)
    ]
    assert_same_rows(
        read_table(spark, quarantine_path).select(
            "request_id", "position", "problem", "body"
        ),
        [
            (request_id, position, error, body if position < 0 else None)
            for request_id, body, position, _, _, error in items
            if error
        ],
    )
    assert responses.dropna().count() == sum(item[-1] is None for item in items)
