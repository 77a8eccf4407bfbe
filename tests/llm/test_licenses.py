import pytest

from tests.helpers import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from textinfer.llm import queries
from textinfer.llm.license_templates import TEMPLATES
from textinfer.llm.licenses import align, scan_licenses

TEMPLATE_SCHEMA = "license_id string, text string"


def collect_license_matches(spark, texts, templates_df=None):
    result_df = scan_licenses(documents(spark, enumerate(texts)), templates_df).orderBy(
        "doc_id"
    )
    return [
        [
            (m.license_id, m.coverage, row.text[m.start : m.end])
            for m in row.licenses.matches
        ]
        for row in result_df.collect()
    ]


def test_every_template_matches_its_own_license_at_any_offset(spark):
    texts = [
        f"é {' '.join(generate_words(n, n * n * 9))} {template.upper()} {' '.join(generate_words(-n, n % 3))}"
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    expected = [
        [(license_id, 1.0, template.upper().rstrip("./"))]
        for license_id, template in TEMPLATES
    ]
    assert collect_license_matches(spark, texts) == expected


def test_coverage_is_fraction_of_template_words_matched(spark):
    words = generate_words("grant", 40)
    edited_text = " ".join(
        [*words[:8], "x", "y", *words[8:20], *words[23:30], "z", *words[31:]]
    )
    rows = [("own", " ".join(words)), (None, "a b c"), ("x", None)]
    templates_df = table(spark, rows, TEMPLATE_SCHEMA)
    texts = [
        edited_text,
        " ".join(words[:31]),
        " ".join(words[31:]),
        " ".join(reversed(words)),
    ]
    assert collect_license_matches(spark, texts, templates_df) == [
        [("own", 36 / 40, edited_text)],
        [],
        [],
        [],
    ]


def test_adjacent_license_statements_are_separate_matches(spark):
    [matches] = collect_license_matches(
        spark, ["All rights reserved. All rights\nreserved; under CC BY-NC 4.0"]
    )
    assert [(license_id, text) for license_id, _, text in matches] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("LicenseRef-All-Rights-Reserved", "All rights\nreserved"),
        ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ]


def test_different_license_name_or_version_does_not_match(spark):
    texts = [
        "under the Zlib License",
        "under the Apache License, Version 1.0",
        "under CC BY 3.0",
    ]
    texts.append("under the Affero General Public License, version 1")
    assert collect_license_matches(spark, texts) == [[]] * 4


def test_edge_case_texts_and_empty_input_have_no_matches(spark):
    assert (
        collect_license_matches(spark, EDGE_CASE_TEXTS * 2)
        == [[]] * len(EDGE_CASE_TEXTS) * 2
    )
    assert collect_license_matches(spark, []) == []


def test_rejects_templates_that_are_missing_or_too_short_for_winnowing(spark):
    for rows in ([], [("x", "two words")]):
        with pytest.raises(ValueError, match="at least"):
            scan_licenses(documents(spark, []), table(spark, rows, TEMPLATE_SCHEMA))


def test_alignment_stays_within_band():
    template = [1, 2, 3, 4, 5, 6, 7]
    text = [1, 2, 3, 4, 0, 0, 5, 6, 7]
    assert align(template, text, 0, 2) == (12, 7, 0, 9)
    assert align(template, text, 0, 1) == (8, 4, 0, 4)


def test_query_detects_declared_licenses(spark, medium_dir):
    statements = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    docs_df = queries.read(spark, medium_dir)
    rows = (
        queries.document_licenses(spark, medium_dir).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count() and any(row.license_ids for row in rows)
    for row in rows:
        text = " ".join(row.text.lower().split())
        assert row.license_ids == [
            license_id for license_id, phrase in statements.items() if phrase in text
        ]
