"""Tests for writing and reading WARC files and assembling captures. All pages and records are synthetic."""

import gzip
import io
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from hazeline.llm import queries
from hazeline.llm.warc import assemble_captures, read_archives, write_archives
from hazeline.llm.warc_format import read_records
from hazeline.statements import statement
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type: str, record_id: str, *concurrent_ids: str) -> bytes:
    links = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}Content-Length: 2\r\n"
    return f"{header}\r\nhi\r\n\r\n".encode()


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path, nothing_is_small):
    large = "é" * 500
    small = "x" * 999
    injected = "\r\n\r\n" + record("response", "forged").decode()
    rows = [
        (1, "http://a.example/x?y#z", large),
        (7, "http://b.example", large),
        (7, "http://b.example", large),
    ]
    rows += [
        (None, None, large),
        (2, "", small),
        (3, "u", small),
        (4, "a b\r\nWARC-Type: revisit", None),
    ]
    rows += [(5, "u", injected), (-6, "u", "long " * 600_000)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).repartition(3), "payload", "content"
    )
    assert write_archives(pages_df, str(tmp_path)) == len(rows)
    captures = assemble_captures(
        read_archives(spark, str(tmp_path)).checkpoint()
    ).collect()

    payloads = {row.capture_id: row.response.payload for row in captures}
    restored = [
        (row.response.page_id, payloads[row.response.refers_to or row.capture_id])
        for row in captures
    ]
    assert Counter(restored) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    revisits = [
        (row.response.page_id, row.original.page_id) for row in captures if row.original
    ]
    assert Counter(revisits) == Counter([(1, 7), (7, 7), (None, 7)])
    assert all(
        (row.response.record_type == "revisit") == bool(row.original)
        for row in captures
    )
    for row in captures:
        assert [rec.target_uri for rec in row.requests + row.metadata] == [
            row.response.target_uri
        ] * 2
    first_request = next(
        row.requests[0] for row in captures if row.response.page_id == 1
    )
    assert (first_request.start_line, first_request.fields) == (
        "GET /x?y HTTP/1.1",
        [("host", "a.example")],
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_concurrent_links_resolve_in_both_directions_across_files(spark, tmp_path):
    plain = [
        record("request", "q1"),
        record("response", "r2"),
        record("metadata", "lost", "gone"),
    ]
    to_gzip = [
        record("response", "r1", "q1"),
        record("metadata", "m1", "q1"),
        record("request", "q2", "gone", "r2"),
    ]
    large_capture = [
        record("response", "r3"),
        *(record("metadata", f"n{index}", "r3") for index in range(600)),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain + plain[:2] + large_capture))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(to_gzip)))
    captures = assemble_captures(
        read_archives(spark, str(tmp_path)).checkpoint()
    ).collect()

    ids_by_capture = {
        row.capture_id: [rec.record_id for rec in row.requests + row.metadata]
        for row in captures
    }
    assert [ids_by_capture[key] for key in ("<r1>", "<r2>", "<lost>")] == [
        ["<q1>", "<m1>"],
        ["<q2>"],
        ["<lost>"],
    ]
    assert sorted(row.capture_id for row in captures if row.response) == [
        "<r1>",
        "<r2>",
        "<r3>",
    ]
    chunk_sizes = [len(row.metadata) for row in captures if row.capture_id == "<r3>"]
    assert sum(chunk_sizes) == 600 and max(chunk_sizes) < 300


@pytest.mark.parametrize(
    "damaged",
    [record("response", "r")[:-5], b"<html>", b"WARC/1.1\r\nWARC-Type: x\r\n\r\n"],
)
def test_malformed_record_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged)))


def test_empty_table_round_trips(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)) == 0
    assert assemble_captures(read_archives(spark, str(tmp_path))).collect() == []


def test_archived_pages_query_matches_reference_sql(spark, small_data_dir, tmp_path):
    with duckdb.connect() as connection:
        quoted_path = f"'{small_data_dir}/pages.parquet'"
        duplicates_sql = (
            f"SELECT page_id + 1000, url, html FROM {quoted_path} WHERE page_id % 3 = 0"
        )
        connection.execute(
            f"CREATE TABLE pages AS FROM {quoted_path} UNION ALL {duplicates_sql}"
        )
        connection.execute(f"COPY pages TO '{tmp_path}/pages.parquet'")
        expected = pa.table(connection.sql(statement("archived_pages")))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
