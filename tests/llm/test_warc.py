"""Test WARC round trips and capture assembly from records written by other crawlers."""

import gzip
import zlib
from datetime import UTC, datetime

from pyspark.sql.functions import coalesce, col

from metaferry.llm import queries, warc_format
from metaferry.llm.captures import assemble_captures, get_field_value, resolve_revisits
from metaferry.llm.warc import PAGE_ID_FIELD, read_records, write_archives
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import expected_rows, create_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, tzinfo=UTC)

# Synthetic payload that mimics the boundary between two WARC records.
FORGED_RECORD_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n\0\nWARC/1."
)


def round_trip_pages(pages_df, archive_dir, **options):
    write_archives(pages_df, str(archive_dir), CAPTURE_TIME, **options)
    captures_df = resolve_revisits(
        assemble_captures(read_records(pages_df.sparkSession, str(archive_dir)))
    )
    return captures_df.select(
        get_field_value(col("metadata"), PAGE_ID_FIELD).cast("long").alias("page_id"),
        "response.target_uri",
        coalesce("original.response.payload", "response.payload").cast("string"),
        get_field_value(col("original.metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("original"),
    )


def record(warc_type, record_id, *concurrent_to, block=b"", length=None):
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_to
    ]
    lines += [f"Content-Length: {len(block) if length is None else length}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    long_html = "é😀\r\n" * 300_000
    rows = [
        (9, "http://a.example/", "same"),
        *[(4, "http://b.example/", "same")] * 2,
        (None, "http://c.example/", "same"),
        (1, None, None),
        (2, "http://d.example/a b\r\nWARC-Type: x", ""),
        (5, "http://e.example/", FORGED_RECORD_PAYLOAD),
        (6, "http://f.example/", long_html),
    ]
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)).coalesce(
        2
    )
    assert collect_rows(
        round_trip_pages(pages_df, tmp_path / "crawl")
    ) == expected_rows(
        (9, "http://a.example/", "same", 4),
        (4, "http://b.example/", "same", None),
        (None, "http://c.example/", "same", 4),
        (1, "about:blank", "", None),
        (2, "http://d.example/a%20b%20%20WARC-Type:%20x", "", 1),
        (5, "http://e.example/", FORGED_RECORD_PAYLOAD, None),
        (6, "http://f.example/", long_html, None),
    )


def test_small_payloads_are_not_deduplicated_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "éa", "éa"])],
        PAGES_SCHEMA,
    )
    captures_df = round_trip_pages(
        pages_df.coalesce(1), tmp_path / "crawl", min_revisit_bytes=3
    )
    assert collect_rows(captures_df, "page_id", "original") == expected_rows(
        (0, None), (1, None), (2, None), (3, 2)
    )

    (archive,) = (tmp_path / "crawl").glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof
    assert len(members) == 12
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_large_record_gzip_member_ends_with_zero_byte():
    member = warc_format.compress_record({}, bytes(17 * 1024 * 1024))
    assert member[-1] == 0 and len(gzip.decompress(member)) > 17 * 1024 * 1024


def test_records_join_across_files_regardless_of_reference_direction(spark, tmp_path):
    first_file_records = [
        record("warcinfo", "info"),
        record("metadata", "a-notes", "a"),
        record("request", "b-ask"),
        record("metadata", "c-notes", "c-ask"),
        record("revisit", "c"),
        record("request", "lost-ask", "lost"),
    ]
    second_file_records = [
        record("response", "b", "b-ask"),
        record("metadata", "b-notes", "b-ask"),
        *[record("request", "a-ask", "a")] * 2,
        record("response", "a", "a-ask"),
        record("request", "c-ask", "c"),
        record("metadata", "lost-notes", "lost"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    record_id_exprs = [
        f"{column}.record_id AS {column}" for column in captures_df.columns[1:]
    ]
    assert collect_rows(captures_df.selectExpr(*record_id_exprs)) == expected_rows(
        *(
            (f"<{name}>", (f"<{name}-ask>",), (f"<{name}-notes>",), ())
            for name in "abc"
        ),
        (None, ("<lost-ask>",), ("<lost-notes>",), ()),
        (None, (), (), ("<info>",)),
    )


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    # The Content-Length values are intentionally invalid.
    records = [
        record("resource", "short", block=b"abcdef", length=2),
        record("resource", "unsized", block=b"abc", length="many"),
        record("resource", "fine", block=b"\xff\xfe"),
        record("resource", "cut", block=b"abc", length=999),
    ]
    (tmp_path / "broken.warc").write_bytes(b"".join(records))
    records_df = read_records(spark, str(tmp_path))
    assert collect_rows(records_df.where("damage IS NULL"), "payload") == expected_rows(
        b"\xff\xfe"
    )
    assert collect_rows(records_df, "damage") == expected_rows(
        "wrong_length", "no_length", None, "truncated"
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert (
        collect_rows(
            round_trip_pages(create_df(spark, [], PAGES_SCHEMA), tmp_path / "crawl")
        )
        == expected_rows()
    )


def test_archived_pages_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.001"
    assert_matches_sql(
        queries.archived_pages(spark, str(data_dir)), data_dir, "archived_pages"
    )
