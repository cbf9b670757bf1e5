"""Write pages as WARC archives, and read archives into a DataFrame of records.

Reads and writes use Spark's built-in file sources, so they work on any file system available to
the cluster, stream files of any size, and leave no partial output when a task fails.
"""

import re
import uuid
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from metaferry import files
from metaferry.llm import warc_format, words
from metaferry.llm.frames import join_narrow_table, coalesce_text

# The field of a capture's metadata record that holds its page_id.
PAGE_ID_FIELD = "page-id"

# The standard profile URI for a revisit record whose payload duplicates an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP = "application/http"
_FIELDS = "application/warc-fields"
_URL_PARTS_PATTERN = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")
_BASE32_SHA1_PATTERN = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)

# The reader flushes a batch when it reaches either the byte limit or the row limit.
_BATCH_BYTES, _BATCH_ROWS = 4 * 1024 * 1024, 4096

_RECORDS_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("start_line", pa.string()),
        (
            "fields",
            pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        ),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("damage", pa.string()),
    ]
)


def write_archives(
    pages_df: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write ``pages_df`` (page_id, url, html) to a new directory of archives, gzipped per record.

    Each page produces a response record with its UTF-8 html, plus concurrent request and metadata
    records. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id (then url; null ids last) is written as a response, and its duplicates as revisit records.

    Null html is written as empty, a null url as ``about:blank``, and control characters and spaces
    in a url as ``%20``. Record ids are deterministic, so duplicate rows produce identical records.
    Other columns are ignored. The write fails if the directory already exists.
    """
    payload = coalesce_text("html").cast("binary")
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    payloads_df = pages_df.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", sha2("payload", 256))
    page_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("original"), count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    captures_df = join_narrow_table(
        payloads_df, originals_df, {"content": col("content")}
    )
    captures_df = captures_df.withColumn("original", nullif("original", page_key)).drop(
        "content"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_batches(batches):
        for batch in batches:
            for batch_slice in words.iter_batch_slices(batch["payload"]):
                captures = [
                    _serialize_capture(date, **row)[:-1]
                    for row in batch[batch_slice].to_pylist()
                ]
                yield pa.record_batch({"members": pa.array(captures, pa.binary())})

    # The text writer copies bytes verbatim, and its line separator restores the stripped zero byte.
    members_df = captures_df.mapInArrow(serialize_batches, "members binary").select(
        col("members").cast("string")
    )
    members_df.write.text(path, compression="none", lineSep="\0")
    for part_path in files.glob_paths(
        pages_df.sparkSession, files.join(path, "part-*.txt")
    ):
        files.rename(
            pages_df.sparkSession,
            part_path,
            part_path.removesuffix(".txt") + ".warc.gz",
        )


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path, returning one row per record.

    For an HTTP block, ``start_line``, ``fields`` and ``payload`` hold its start line, headers and
    body. For a WARC fields block, ``fields`` holds the parsed fields. ``payload_bytes`` and
    ``payload_digest`` are computed from the bytes read, even if ``with_payloads`` is false and
    ``payload`` is null. Corrupt records are kept: ``damage`` is ``no_length``, ``truncated``,
    ``wrong_length``, ``wrong_digest`` or null. A missing record id is derived from the content.

    Spark reads a large uncompressed file in splits. A record that spans two splits is reported
    as corrupt if its payload looks like additional records.
    """
    chunks_df = spark.read.text(
        path, lineSep=warc_format.RECORD_BOUNDARY.decode()
    ).select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        col("value").cast("binary"),
    )

    def parse_batches(batches):
        input_rows = (
            row for batch in batches for row in zip(batch[0].to_pylist(), batch[1])
        )
        rows, buffered_bytes = [], 0
        for _, split_rows in groupby(input_rows, itemgetter(0)):
            for record in warc_format.parse_records(
                chunk.as_py() for _, chunk in split_rows
            ):
                rows.append(_record_to_row(record, with_payloads))
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    return chunks_df.mapInArrow(parse_batches, from_arrow_schema(_RECORDS_SCHEMA))


def _generate_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _serialize_capture(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    """Serialize one page as a request, a response or revisit, and a metadata record."""
    digest = warc_format.digest(payload)
    capture_id = _generate_record_id(date, page_id, url, digest)

    def build_record(record_type, record_id, content_type, block, extra_headers):
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        headers |= {
            "WARC-Target-URI": url,
            **extra_headers,
            "Content-Type": content_type,
        }
        return warc_format.compress_record(headers, block)

    def build_concurrent_record(record_type, content_type, block):
        extra_headers = {"WARC-Concurrent-To": capture_id}
        return build_record(
            record_type,
            _generate_record_id(record_type, capture_id),
            content_type,
            block,
            extra_headers,
        )

    record_type, body, warc_headers = (
        "response",
        payload,
        {"WARC-Payload-Digest": f"sha1:{digest}"},
    )
    if original:
        record_type, body = "revisit", b""
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _generate_record_id(
            date, original["page_id"], original["url"], digest
        )
    host, target = _URL_PARTS_PATTERN.match(url).groups(default="")
    request = warc_format.message(f"GET {target or '/'} HTTP/1.1", {"Host": host})
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = warc_format.message("HTTP/1.1 200 OK", http_headers, body)
    metadata = b"" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    return (
        build_concurrent_record("request", f"{_HTTP}; msgtype=request", request)
        + build_record(
            record_type,
            capture_id,
            f"{_HTTP}; msgtype=response",
            response,
            warc_headers,
        )
        + build_concurrent_record("metadata", _FIELDS, metadata)
    )


def _record_to_row(record: warc_format.Record, with_payload: bool) -> dict:
    content_type = (record.header("content-type") or "").lower()
    start_line = b""
    field_lines = b""
    payload = record.block
    if content_type.startswith(_HTTP):
        start_line, field_lines, payload = warc_format.split_message(record.block)
    elif content_type.startswith(_FIELDS):
        field_lines, payload = record.block, b""
    record_type = record.header("warc-type")
    digest = warc_format.digest(payload)
    declared_digest = _BASE32_SHA1_PATTERN.fullmatch(
        record.header("warc-payload-digest") or ""
    )
    has_digest_mismatch = (
        record_type == "response"
        and declared_digest
        and declared_digest[1].upper() != digest
    )
    fields = warc_format.parse_fields(field_lines)
    return {
        "record_id": record.header("warc-record-id")
        or _generate_record_id(record.headers, digest),
        "record_type": record_type,
        "concurrent_to": record.headers.get("warc-concurrent-to", []),
        "refers_to": record.header("warc-refers-to"),
        "target_uri": record.header("warc-target-uri"),
        "date": record.header("warc-date"),
        "start_line": start_line.decode(errors="replace") or None,
        "fields": [
            (name, value) for name, values in fields.items() for value in values
        ],
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "damage": record.damage or ("wrong_digest" if has_digest_mismatch else None),
    }
