"""Write pages to WARC archives with payload deduplication, and read archives back.

Tasks stream archives through PyArrow file systems, so the folder must be accessible from all
executors: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from lexharvest import filesystem
from lexharvest.llm.frames import (
    arrow_schema,
    to_record_batch,
    as_tuples,
    save,
    split_batches,
    to_utf8_bytes,
)
from lexharvest.llm.warc_records import (
    Record,
    digest,
    encode_record,
    encode_headers,
    read_records,
)
from lexharvest.primitives.relational import lookup

RECORD_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, url string, date string, "
    "page_id bigint, original_id string, payload binary, payload_bytes bigint, "
    "payload_digest string, error string"
)

_ARCHIVE_SCHEMA = "path string, records bigint, length bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_HEADER_BYTES = 500


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder; return the file manifest.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id,
    then URL, is written as a response and the others as revisits of it. Null html becomes an empty
    payload, a null id sorts first and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records. Pages are
    never truncated, other columns are ignored, and empty input produces no archives.

    Each task writes one archive to a hidden temporary file and renames it on completion, so a
    retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    captures = _with_originals(pages, min_revisit_bytes)
    filesystem.make_dirs(spark, folder)
    output_uri = filesystem.get_qualified_uri(spark, folder)
    manifest_schema = arrow_schema(_ARCHIVE_SCHEMA)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(as_tuples, split_batches(batches)))
        if (first_row := next(rows, None)) is None:
            return
        arrow_fs, base_path = _get_fs_and_path(output_uri)
        filename = f"part-{first_row[0]:05}.warc.gz"
        temp_path = f"{base_path}/_{uuid.uuid4().hex}"
        record_count = bytes_written = 0
        with arrow_fs.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as archive:
            for _, page, original, payload in chain([first_row], rows):
                bytes_written += archive.write(
                    _encode_page_record(page, original, payload, date)
                )
                record_count += 1
        arrow_fs.move(temp_path, f"{base_path}/{filename}")
        yield to_record_batch(
            [(f"{output_uri}/{filename}", record_count, bytes_written)], manifest_schema
        )

    with_partition_id = captures.select(
        spark_partition_id(), "page", "original", "payload"
    )
    return save(with_partition_id.mapInArrow(write_partition, _ARCHIVE_SCHEMA))


def list_archives(
    spark: SparkSession, folder: str, with_content: bool = False
) -> DataFrame:
    """Return the ``path`` and ``length`` of every ``.warc.gz`` file under ``folder``.

    For file systems that only Spark can access, set ``with_content`` to load each file in full.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    archives = files.select(
        col("_metadata.file_path").alias("path"), "length", "content"
    )
    return archives if with_content else archives.drop("content")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each archive in the ``path`` column sequentially into ``RECORD_SCHEMA`` rows.

    Block and payload digest mismatches are reported in ``error``. A corrupt byte range produces
    one row with only ``path``, ``offset`` and ``error``, and later records are still read. A
    revisit has no ``payload``, but carries the id, size and digest of its original. Null paths are
    skipped, and duplicate paths are read once.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, *content in chain.from_iterable(
            map(as_tuples, split_batches(batches))
        ):
            rows, buffered_bytes = [], 0
            with io.BytesIO(*content) if content else _open(path) as archive:
                for record in read_records(archive):
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield to_record_batch(rows, schema)
                        rows, buffered_bytes = [], 0
            yield to_record_batch(rows, schema)

    if "content" in archives.columns:
        return (
            archives.select("path", "content")
            .dropna()
            .mapInArrow(read_partition, RECORD_SCHEMA)
        )
    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "path")
    return partitioned_paths.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``records`` without payloads, adding each revisit's original page id as ``refers_to``.

    A revisit whose original is missing, corrupt or has a different digest gets the error
    ``no_original``.
    """
    index = save(records.drop("payload"))
    join_keys = ["original_id", "payload_digest"]
    originals = (
        index.filter((col("record_type") == "response") & col("error").isNull())
        .groupBy(col("record_id").alias("original_id"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = lookup(
        index.filter(is_revisit), originals, join_keys, spread_by=["path", "offset"]
    )
    missing_original_error = when(col("original_bytes").isNull(), "no_original")
    resolved = revisits.withColumns(
        {
            "payload_bytes": coalesce("original_bytes", "payload_bytes"),
            "error": coalesce("error", missing_original_error),
        }
    )
    non_revisits = index.filter(~is_revisit)
    return resolved.drop("original_bytes").unionByName(
        non_revisits, allowMissingColumns=True
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``page`` and ``payload``, with the ``original`` page for duplicate payloads."""
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        to_utf8_bytes("url").alias("url"),
    )
    captures = pages.select(
        page.alias("page"), to_utf8_bytes("html").alias("payload")
    ).withColumn("content", unhex(sha2("payload", 256)))
    # This shuffles digests, not payloads. The join avoids a shuffle if the result can be broadcast.
    originals = (
        captures.filter(length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return lookup(captures, save(originals), ["content"], spread_by=["page"])


def _encode_page_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> bytes:
    payload_digest = digest(payload)
    is_revisit = original is not None and original != page
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, payload_digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header_bytes = encode_headers("HTTP/1.1 200 OK", http_headers)
    return encode_record(
        headers, header_bytes if is_revisit else header_bytes + payload
    )


def _target_uri(page: dict) -> str:
    url = page["url"].decode("utf-8", "replace") or "about:blank"
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record_id(page: dict, payload_digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {payload_digest} ".encode() + page["url"]
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record_to_row(path: str, record: Record) -> tuple:
    get_header = record.headers.get
    payload = record.payload
    content_length = record.http_headers.get("content-length", "")
    return (
        path,
        record.offset,
        get_header("warc-record-id"),
        get_header("warc-type"),
        get_header("warc-target-uri"),
        get_header("warc-date"),
        _parse_int(get_header("warc-page-id", "")),
        get_header("warc-refers-to"),
        payload,
        _parse_int(content_length) if payload is None else len(payload),
        get_header("warc-payload-digest", "").partition(":")[2] or None,
        record.error,
    )


def _parse_int(text: str) -> int | None:
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None


def _open(uri: str) -> io.BufferedReader:
    arrow_fs, file_path = _get_fs_and_path(uri)
    return io.BufferedReader(arrow_fs.open_input_file(file_path), _BUFFER_BYTES)


def _get_fs_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
