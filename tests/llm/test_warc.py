import gzip
import random
import zlib
from datetime import UTC, datetime

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, documents, numbered
from textinfer.llm import queries, queries_sql
from textinfer.llm.warc import assemble_captures, read_warc, write_warc
from textinfer.llm.warc_format import format_record

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, block: bytes, concurrent_to: str | None = None
) -> bytes:
    headers = {"WARC-Type": record_type, "WARC-Record-ID": record_id}
    if concurrent_to:
        headers["warc-concurrent-to"] = f"\r\n {concurrent_to}"
    if record_type != "metadata":
        headers["Content-Type"] = "application/http"
    return format_record(headers, block)


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        *["é" * 50] * 700,
        *["x" * 99] * 2,
        *["y" * 3_000_000] * 2,
    ]
    rows = [
        (page_id, "http://example.org/", html) for page_id, html in numbered(payloads)
    ]
    pages_table = make_arrow_table([*rows, rows[9], (None, None, "a")], PAGE_SCHEMA)
    pq.write_table(pages_table, tmp_path / "pages.parquet")
    first_id_by_html = {
        html: page_id for page_id, _, html in sorted(rows, reverse=True)
    }
    expected = []
    for page_id, _, html in rows:
        size = len((html or "").encode())
        is_revisit = size >= 100 and first_id_by_html[html] != page_id
        type_and_reference = (
            ("revisit", first_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, size, brute_force.sha256(html or ""), *type_and_reference)
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.archived_pages(spark, small_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, small_dir, "pages")


def test_empty_input_returns_no_captures(spark, tmp_path):
    pq.write_table(make_arrow_table([], PAGE_SCHEMA), tmp_path / "pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_binary_payloads_round_trip_and_urls_cannot_inject_headers(spark, tmp_path):
    # These synthetic payloads and URLs deliberately mimic WARC records, delimiters and headers.
    rng = random.Random(0)
    payloads = [
        make_warc_record("response", "<a>", b"inner"),
        bytes(range(256)),
        b"\r\n",
        b"\r\n\r",
    ]
    payloads += [bytes(rng.choices(b"\r\n\r\n\0", k=200_000))]
    urls = ["http://a/\r\nWARC-Type: x", None, "", "http://é/ ?q#f", "no scheme"]
    pages_df = documents(
        spark, zip(range(5), urls, payloads), "page_id int, url string, html binary"
    )
    write_warc(pages_df, str(tmp_path / "out"))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path / "out")))
    expected_uris = ["http://a/%0D%0AWARC-Type:%20x", *["about:blank"] * 2]
    expected_uris += ["http://%C3%A9/%20?q#f", "no%20scheme"]
    assert_same_rows(
        captures_df.select("target_uri", "response.payload"),
        zip(expected_uris, payloads),
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = documents(
        spark, [(7, "https://example.org/a?b#c", "<p>")], PAGE_SCHEMA
    ).coalesce(1)
    write_warc(
        pages_df, str(tmp_path / "out"), captured_at=datetime(2025, 3, 3, tzinfo=UTC)
    )
    remaining = b"".join(f.read_bytes() for f in (tmp_path / "out").glob("*.warc.gz"))
    members = []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    request, response, metadata = members
    assert request.endswith(b"GET /a?b HTTP/1.1\r\nHost: example.org\r\n\r\n\r\n\r\n")
    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2025-03-03T00:00:00Z\r\n" in response
    assert metadata.endswith(b"Content-Length: 12\r\n\r\npage-id: 7\r\n\r\n\r\n")


def test_assembles_captures_across_files_despite_corrupt_records(spark, tmp_path):
    # Build a synthetic archive with deliberately corrupt records.
    first_response = make_warc_record(
        "response", "<1>", b"HTTP/1.1 200 OK\r\n\r\none", "<ask-1>"
    )
    plain_records = [
        first_response,
        b"stray\r\nbytes\r\n",
        make_warc_record("request", "<ask-2>", b"GET /2", "<2>"),
    ]
    gzip_records = [
        make_warc_record("request", "<ask-1>", b"GET /1", "<1>"),
        make_warc_record(
            "metadata",
            "<note-1>",
            b"via: seed\r\noutlink: a\r\noutlink: b\r\n",
            "<ask-1>",
        ),
        make_warc_record("response", "<2>", b"HTTP/1.1 404\r\n\r\ntwo"),
        make_warc_record("metadata", "<note-2>", b"hops: 2\r\n", "<2>"),
        make_warc_record("resource", "<3>", b"head\r\n\r\nthree", "<2>"),
        make_warc_record("request", "<orphan>", b"GET /4", "<4>"),
        first_response,
        make_warc_record("response", "<cut>", b"x" * 100)[:-50],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records_df = read_warc(spark, str(tmp_path))
    corrupt_df = records_df.filter("problem IS NOT NULL").select("record_id", "problem")
    assert_same_rows(
        corrupt_df, [(None, "no record header"), ("<cut>", "wrong length")]
    )
    assert_same_rows(
        assemble_captures(records_df).selectExpr(
            "record_id",
            "response.payload",
            "request.http_head",
            "flatten(metadata.fields)",
        ),
        [
            (
                "<1>",
                b"one",
                "GET /1",
                [("via", "seed"), ("outlink", "a"), ("outlink", "b")],
            ),
            ("<2>", b"two", "GET /2", [("hops", "2")]),
            ("<3>", b"three", None, []),
        ],
    )
