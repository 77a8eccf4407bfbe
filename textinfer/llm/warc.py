"""Write pages to WARC files, read WARC files, and assemble their records into captures.

I/O goes through Spark's built-in writer and readers, so archives can be stored on any file system
that Spark supports, and failed or retried tasks leave no partial output.
"""

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs
from textinfer.llm.tables import (
    SLICE_BYTES,
    Columns,
    ddl_to_arrow_schema,
    column,
    salted_join,
    materialize_result,
    map_slices,
    scratch_space,
)
from textinfer.llm.warc_format import (
    BLANK_LINE,
    Record,
    format_record,
    gzip_member,
    parse_records,
)
from textinfer.models.sharing import ship_package
from textinfer.partitioning import lookup_join
from textinfer.sources import files

RECORD_SCHEMA = """record_id string, record_type string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, http_head string, payload binary,
    payload_bytes bigint, payload_digest string, problem string, file string"""

_IS_MAIN_RECORD = "record_type IN ('response', 'revisit', 'resource')"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_TARGET = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")


def _make_record_id(kind: str, page_id: int, digest: str) -> str:
    """Build a deterministic id, so retries are idempotent and a revisit can derive its original's."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{page_id}/{digest}').urn}>"


def _build_capture_records(page: dict, date: str) -> Iterator[bytes]:
    """Yield the request, response (or revisit) and metadata records for one page."""
    page_id = page["page_id"]
    digest = page["digest"]
    payload = page["text"]
    uri = quote(page["url"] or "about:blank", safe=string.punctuation)
    main_id = _make_record_id("main", page_id, digest)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_headers: dict,
        block: bytes,
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        return format_record(
            {
                **common_headers,
                "WARC-Target-URI": uri,
                **extra_headers,
                "Content-Type": content_type,
            },
            block,
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        record_id = _make_record_id(record_type, page_id, digest)
        return build_record(
            record_type,
            record_id,
            content_type,
            {"WARC-Concurrent-To": main_id},
            block.encode(),
        )

    host, target = _HOST_AND_TARGET.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_concurrent_record(
        "request", "application/http;msgtype=request", request
    )

    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    record_type, extra_headers = "response", {"WARC-Payload-Digest": f"sha256:{digest}"}
    if page["original"] not in (None, page_id):
        record_type, payload = "revisit", b""
        extra_headers["WARC-Profile"] = _REVISIT_PROFILE
        extra_headers["WARC-Refers-To"] = _make_record_id(
            "main", page["original"], digest
        )
    yield build_record(
        record_type,
        main_id,
        "application/http;msgtype=response",
        extra_headers,
        http_head + payload,
    )
    yield build_concurrent_record(
        "metadata", "application/warc-fields", f"page-id: {page_id}\r\n"
    )


def _archive_slice(batch: pa.RecordBatch, date: str, level: int) -> Columns:
    """Serialize each capture as gzip members, omitting the trailing zero byte.

    The text writer restores that byte as the line separator. A gzip member ends with the most
    significant byte of its 32-bit uncompressed length, which is 0 for the small metadata record.
    """
    captures = (_build_capture_records(page, date) for page in batch.to_pylist())
    return [
        [b"".join(gzip_member(r, level) for r in records)[:-1] for records in captures]
    ]


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression_level: int = 1,
) -> None:
    """Write a new directory of ``.warc.gz`` files, one per task, with one gzip member per record.

    Each page produces a request, a response and a metadata record containing its id. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    the response, and the others get revisit records that refer to it. Payloads may be text (written
    as UTF-8) or binary, of any length, and null is written as empty. Invalid URI characters are
    percent-encoded, and a missing URL becomes ``about:blank``. Rows with a null id are dropped, and
    duplicate rows produce duplicate records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        column(key).cast("bigint").alias("page_id"),
        column(url).cast("string").alias("url"),
        F.coalesce(column(payload).cast("binary"), F.lit(b"")).alias("text"),
    )
    rows = rows.filter("page_id IS NOT NULL").withColumn("digest", F.sha2("text", 256))
    eligible_by_digest = rows.filter(F.length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = eligible_by_digest.agg(
        *parse_exprs("min(page_id) AS original", "count(*) AS copies")
    ).filter("copies > 1")
    with scratch_space(spark) as workspace:
        with_original = lookup_join(
            rows,
            workspace.store(duplicates.drop("copies")),
            "digest",
            "page_id",
            "left",
        )
        serialize = partial(_archive_slice, date=date, level=compression_level)
        members = map_slices(with_original, serialize, "value binary")
        members.select(F.col("value").cast("string")).write.text(
            path, "none", lineSep="\0"
        )
    for name in files.list_names_with_prefix(spark, path, "part-"):
        files.move(
            spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )


def _record_to_row(record: Record, file_path: str, payloads: bool) -> tuple:
    record_type = record.field("warc-type")
    http_head = None
    payload = record.block
    if (record.field("content-type") or "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
        http_head = http_head.decode(errors="replace")
    return (
        record.field("warc-record-id"),
        record_type,
        record.fields.get("warc-concurrent-to", []),
        record.field("warc-refers-to"),
        record.field("warc-target-uri"),
        record.field("warc-date"),
        http_head,
        payload if payloads or record_type == "metadata" else None,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record.problem,
        file_path,
    )


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at a path into one ``RECORD_SCHEMA`` row per record.

    Compressed files are streamed and may be of any size; uncompressed ones must fit in task memory.
    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the bytes actually read.
    If ``payloads`` is false, only metadata records keep their payload. Corrupt records have a
    non-null ``problem``.
    """
    ship_package(spark)
    row_type = pa.struct(ddl_to_arrow_schema(RECORD_SCHEMA))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rows, buffered_bytes = [], 0
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            for record in parse_records(chunk + BLANK_LINE for _, chunk in file_chunks):
                rows.append(_record_to_row(record, file_path, payloads))
                if (
                    buffered_bytes := buffered_bytes
                    + len(file_path)
                    + len(record.block)
                ) >= 4 * SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    # Gzip files are not splittable, so a single task receives all of a file's chunks in order.
    compressed = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc").select(
        "path", "content"
    )
    chunks = compressed.selectExpr("_metadata.file_path", "binary(value)").union(
        uncompressed
    )
    return chunks.mapInArrow(parse_files, RECORD_SCHEMA)


def _link_concurrent_records(records: DataFrame) -> DataFrame:
    """Return ``record_id, main_id`` pairs linking request and metadata records to main records."""
    links = records.selectExpr(
        "record_id", "record_type", "explode(concurrent_to) AS other"
    )
    direct_links = links.selectExpr(
        f"if({_IS_MAIN_RECORD}, other, record_id) AS record_id",
        f"if({_IS_MAIN_RECORD}, record_id, other) AS main_id",
    )
    request_links = direct_links.join(
        records.filter("record_type = 'request'"), "record_id", "left_semi"
    )
    metadata_links = links.filter("record_type = 'metadata'")
    indirect_links = metadata_links.join(
        request_links.withColumnRenamed("record_id", "other"), "other"
    )
    return direct_links.unionByName(indirect_links.select("record_id", "main_id"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return a nested row per capture: ``record_id, target_uri, date, response, request, metadata``.

    A capture is a response, revisit or resource record plus its concurrent request and metadata
    records, which may be in any file. Either record may reference the other, and metadata may
    reference the request. If there are several requests, the one with the smallest id is used; if
    there are none, ``request`` is null. Records are deduplicated by id, and corrupt or orphaned
    records are dropped.
    """
    valid_records = records.filter("problem IS NULL AND record_id IS NOT NULL")
    unique_records = materialize_result(
        valid_records.dropDuplicates(["record_id"]), "warc-records"
    )
    request_expr = (
        "if(record_type = 'request', struct(record_id, http_head, payload), NULL)"
    )
    metadata_expr = "if(record_type = 'metadata', struct(record_id, string(payload) AS block), NULL)"
    concurrent_records = (
        unique_records.filter("record_type IN ('request', 'metadata')")
        .join(_link_concurrent_records(unique_records), "record_id")
        .groupBy(F.col("main_id").alias("record_id"))
        .agg(
            *parse_exprs(
                f"min({request_expr}) AS request",
                f"sort_array(collect_set({metadata_expr})) AS notes",
            )
        )
    )
    field_pattern = r"'(?m)^([^:\\s]+):[ \\t]*([^\\r\\n]*)'"
    names, values = (
        f"regexp_extract_all(note.block, {field_pattern}, {group})" for group in (1, 2)
    )
    fields_expr = f"zip_with({names}, {values}, (name, value) -> struct(name, value))"
    return (
        unique_records.filter(_IS_MAIN_RECORD)
        .join(concurrent_records, "record_id", "left")
        .selectExpr(
            "record_id",
            "target_uri",
            "try_cast(date AS timestamp) AS date",
            """struct(record_type, http_head, payload, payload_bytes, payload_digest, refers_to,
                file) AS response""",
            "request",
            f"""transform(coalesce(notes, array()),
                note -> struct(note.record_id, {fields_expr} AS fields)) AS metadata""",
        )
    )


def get_metadata_field(metadata: str, name: str) -> str:
    """Return a SQL expression for the first value of a field in a capture's metadata records."""
    return f"get(filter(flatten({metadata}.fields), field -> field.name = '{name}'), 0).value"


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the full capture a revisit refers to, or null if none."""
    materialized = materialize_result(captures, "warc-captures")
    revisits = materialized.filter("response.refers_to IS NOT NULL").selectExpr(
        "*", "response.refers_to"
    )
    non_revisits = materialized.filter("response.refers_to IS NULL")
    originals = non_revisits.selectExpr(
        "record_id AS refers_to", "struct(*) AS original"
    )
    resolved = salted_join(revisits, originals, "refers_to", "record_id", "left").drop(
        "refers_to"
    )
    return resolved.unionByName(non_revisits, allowMissingColumns=True)
