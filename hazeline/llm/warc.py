"""Write pages as WARC transactions, read web archives, and assemble their records into one nested row per capture."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from hazeline.llm import warc_format
from hazeline.llm.batches import BATCH_BYTES, map_partitions
from hazeline.llm.files import new_file, open_file, require_empty_folder
from hazeline.llm.frames import as_utf8_bytes, as_text, with_row_keys
from hazeline.llm.warc_format import (
    serialize_fields,
    compute_warc_digest,
    serialize_record,
    sanitize_uri,
)
from hazeline.operators.lookup import skew_safe_join, with_salt
from hazeline.operators.ranking import first_n_per_key
from hazeline.sources.folders import list_names, scratch_space

MIN_REVISIT_BYTES = 1000
# Record types that represent a capture. Request and metadata records are attached to them.
CAPTURE_TYPES = ("response", "revisit", "resource")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_RECORDS = """archive string, position long, record_id string, record_type string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, page_id long, start_line string,
    fields array<struct<name: string, value: string>>, payload_bytes long, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write each ``page_id, url, html`` row as request, response and metadata records, and return the page count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id`` stores the
    payload, and its duplicates get a revisit record that refers to it. Each task streams its pages into one
    ``.warc.gz`` file, with one gzip member per record. ``output_dir`` must be new or empty.

    A null ``html`` is treated as empty, a missing ``url`` becomes ``about:blank`` and a null ``page_id`` sorts
    lowest. Duplicate rows are written as separate captures, only one of which stores a deduplicated payload.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    require_empty_folder(spark, output_dir)
    date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    crawl_id = uuid.uuid4()
    typed_df = pages.select(
        col("page_id").cast("long"),
        as_text("url").alias("url"),
        as_utf8_bytes("html").alias("payload"),
    )
    keyed_df, key_col = with_row_keys(typed_df, "page_id")
    content_hash = when(
        length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))
    )
    hashed_df = keyed_df.withColumnRenamed(key_col, "key").withColumn(
        "content", content_hash
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        page_count = 0
        with new_file(f"{output_dir}/{filename}") as stream:
            stream.write(
                gzip.compress(
                    _build_warcinfo_record(filename, crawl_id, date),
                    _GZIP_LEVEL,
                    mtime=0,
                )
            )
            for batch in chain([first_batch], batches):
                records = chain.from_iterable(
                    _build_capture_records(page, crawl_id, date)
                    for page in batch.to_pylist()
                )
                stream.write(
                    b"".join(
                        gzip.compress(record, _GZIP_LEVEL, mtime=0)
                        for record in records
                    )
                )
                page_count += batch.num_rows
        yield {"pages": [page_count]}

    with scratch_space(spark) as scratch:
        groups = hashed_df.filter("content IS NOT NULL").groupBy("content")
        canonical_df = groups.agg(
            F.max(struct("page_id", "url", "key")).alias("holder"),
            count("*").alias("copies"),
        )
        duplicates_df = scratch.save(canonical_df.filter("copies > 1").drop("copies"))
        counts_df = map_partitions(
            skew_safe_join(hashed_df, duplicates_df, "content", ["key"]).drop(
                "content"
            ),
            write_partition,
            "pages long",
        )
        return counts_df.agg(F.sum("pages")).first()[0] or 0


def _make_record_id(crawl_id: uuid.UUID, *parts: object) -> str:
    return f"<{uuid.uuid5(crawl_id, repr(parts)).urn}>"


def _build_warcinfo_record(filename: str, crawl_id: uuid.UUID, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(crawl_id, filename),
        "WARC-Date": date,
    }
    block = serialize_fields({"software": "hazeline", "format": "WARC File Format 1.1"})
    return serialize_record(
        {
            **fields,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        },
        block,
    )


def _build_capture_records(
    page: dict, crawl_id: uuid.UUID, date: str
) -> Iterator[bytes]:
    """Yield a page's three records. The request and metadata link to the response via ``WARC-Concurrent-To``."""
    uri = sanitize_uri(page["url"])
    payload = page["payload"]
    canonical_page = page["holder"]
    capture_id = _make_record_id(crawl_id, page["key"])

    def build_record(
        record_type: str, content_type: str, fields: dict, block: bytes
    ) -> bytes:
        record_id = (
            capture_id
            if record_type in CAPTURE_TYPES
            else _make_record_id(crawl_id, page["key"], record_type)
        )
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return serialize_record(
            {**base_fields, **fields, "Content-Type": content_type}, block
        )

    host, path = _HOST_AND_PATH.match(uri).groups()
    link_fields = {"WARC-Concurrent-To": capture_id}
    request = b"GET /%b HTTP/1.1\r\n%b\r\n" % (
        path.encode(),
        serialize_fields({"Host": host}),
    )
    yield build_record(
        "request", "application/http;msgtype=request", link_fields, request
    )

    http_headers = serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    record_type, fields = "response", {
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": compute_warc_digest(payload),
    }
    if canonical_page and canonical_page["key"] != page["key"]:
        record_type, payload = "revisit", b""
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(crawl_id, canonical_page["key"])
        fields["WARC-Refers-To-Target-URI"] = sanitize_uri(canonical_page["url"])
        fields["WARC-Refers-To-Date"] = date
    yield build_record(
        record_type,
        "application/http;msgtype=response",
        fields,
        b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (http_headers, payload),
    )
    yield build_record(
        "metadata",
        "application/warc-fields",
        link_fields,
        serialize_fields({"page-id": page["page_id"]}),
    )


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into one row per record. Each file is streamed by one task.

    ``start_line`` and ``fields`` are parsed from the record's HTTP header or field list, and ``payload`` is the
    remaining content. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the bytes read, even
    when ``payloads`` is false and the payload itself is omitted. A corrupt file fails the job.
    """
    filenames = sorted(
        name
        for name in list_names(spark, input_dir)
        if name.endswith((".warc", ".warc.gz"))
    )
    files_df = spark.createDataFrame(
        pa.table({"archive": pa.array(filenames, pa.string())})
    )
    num_partitions = max(
        min(len(filenames), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with open_file(f"{input_dir}/{name}") as file:
                stream = io.BufferedReader(
                    pa.CompressedInputStream(file, "gzip")
                    if name.endswith(".gz")
                    else file
                )
                for position, record in enumerate(warc_format.read_records(stream)):
                    payload = record["payload"] if payloads else None
                    rows.append(
                        {
                            **record,
                            "archive": name,
                            "position": position,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += 512 + len(payload or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield rows
                        rows, buffered_bytes = [], 0
            yield rows

    return map_partitions(
        files_df.repartition(num_partitions), read_partition, _RECORDS
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join records on their concurrent-to IDs into one nested row per capture.

    Each row has ``capture_id``, the ``response`` (or revisit or resource) record, its ``requests`` and
    ``metadata``, and ``original``, the response that a revisit refers to. ``records`` is scanned several times, so
    pass a materialized table. A capture's records may span files. Two records match if either references the
    other or both reference a third. A record that matches several captures prefers one it references directly,
    with ties broken by lowest ID.

    An unmatched request or metadata record gets its own row with a null ``response``. A record without an ID is
    identified by its archive and position. If records share an ID, the first is kept. A capture with hundreds of
    attached records overflows into additional rows with ``part`` above 0 and a null ``response``.
    """
    record_id = coalesce("record_id", concat_ws("#", "archive", "position"))
    links = array_union(array(record_id), coalesce("concurrent_to", array()))
    nested = records.select(
        record_id.alias("id"),
        links.alias("links"),
        struct(*records.columns).alias("record"),
    )
    captures = nested.filter(col("record.record_type").isin(*CAPTURE_TYPES))
    auxiliary_records = nested.filter(
        col("record.record_type").isin("request", "metadata")
    )

    capture_links = captures.select(
        col("id").alias("capture_id"), posexplode("links").alias("hops", "link")
    )
    capture_links = first_n_per_key(capture_links, ["link"], ["hops", "capture_id"])
    candidates = skew_safe_join(
        auxiliary_records.select("id", "record", explode("links").alias("link")),
        capture_links,
        "link",
        ["id"],
    )
    best_matches = first_n_per_key(
        candidates,
        ["id"],
        [asc_nulls_last("hops"), "capture_id", "record.archive", "record.position"],
    )
    attached = best_matches.select(
        coalesce("capture_id", "id").alias("capture_id"), "id", "record"
    )
    capture_records = with_salt(attached, "capture_id", ["id"], "part").unionByName(
        _resolve_revisits(captures).selectExpr(
            "id AS capture_id", "0L AS part", "record", "original"
        ),
        allowMissingColumns=True,
    )

    def when_record_type(*record_types: str):
        return when(col("record.record_type").isin(*record_types), col("record"))

    return capture_records.groupBy("capture_id", "part").agg(
        F.min(when_record_type(*CAPTURE_TYPES)).alias("response"),
        sort_array(collect_list(when_record_type("request"))).alias("requests"),
        sort_array(collect_list(when_record_type("metadata"))).alias("metadata"),
        F.min("original").alias("original"),
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to its original response's location, page and payload digest, without copying the payload."""
    record_type = col("record.record_type")
    fields = (
        "archive",
        "position",
        "record_id",
        "target_uri",
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    original = struct(*(f"record.{field}" for field in fields)).alias("original")
    responses = captures.filter(record_type == "response").select(
        col("id").alias("refers_to"), original
    )
    revisits = captures.filter(record_type == "revisit").withColumn(
        "refers_to", col("record.refers_to")
    )
    resolved = skew_safe_join(
        revisits,
        first_n_per_key(responses, ["refers_to"], ["original"]),
        "refers_to",
        ["id"],
    )
    return resolved.unionByName(
        captures.filter(record_type != "revisit"), allowMissingColumns=True
    )
