"""Tests for message parsing, decoding and fetching, using synthetic sites, pages and payloads."""

from __future__ import annotations

import io
import time
import uuid
from collections import Counter
from http.client import HTTPResponse
from unittest.mock import Mock
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lexharvest.operators.extraction import (
    ExtractionSettings,
    cells_to_records,
    extract_records,
)
from lexharvest.queries.extraction import fetch_live_sites
from lexharvest.sources import download
from lexharvest.sources.encodings import decode_pages
from lexharvest.sources.handoffs import unpack_handoffs, find_unreadable_messages
from lexharvest.sources.listings import LISTING_TABLE, parse_rows
from lexharvest.sources.sites import LiveSites
from lexharvest.sources.tables import read_table, repartition_small_scan
from tests.support.tables import day, make_df, collect_sorted_tuples, write_tables

AGENCY = {
    "entity": "Faros",
    "origin": "https://f.example",
    "listing_url": "https://f.example/?a",
}
PAGE = """<table><tbody><tr>
  <td class="views-field views-field-title"><a href="/1.pdf">Resolución “1” de 2022</a></td>
  <td class="views-field views-field-field-fecha--1">2022-07-29</td>
</tr></tbody></table>"""


def collect_unpacked_records(spark, *payloads: str | None) -> list[tuple]:
    rows = [{"payload_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    records_df = unpack_handoffs(make_df(spark, "handoff_payloads", rows))
    return collect_sorted_tuples(records_df, "payload_id", "record_num", "title")


def test_unpacking_preserves_json_literal_text(spark):
    expected_by_literal = {
        "14.0": "14.0",
        "14.50": "14.50",
        "1e1": "1e1",
        "-0": "-0",
        "9" * 30: "9" * 30,
        "true": "true",
        "NaN": None,
        '"NaN"': None,
        "null": None,
        r'" a\"1.50}\\ ó"': ' a"1.50}\\ ó',
    }
    payload = (
        "["
        + ",\n".join(f'{{"title": {value} }}' for value in expected_by_literal)
        + "]"
    )
    assert [title for *_, title in collect_unpacked_records(spark, payload)] == list(
        expected_by_literal.values()
    )


def test_malformed_payloads_do_not_affect_valid_payloads(spark):
    record_json = '{"title": "a"}'
    malformed_payloads = [
        None,
        "",
        "[]",
        "null",
        record_json,
        f"[{record_json}",
        f"[{record_json},]",
        f"[{record_json}] x",
        f"[{record_json}, 1]",
        f"[{record_json}, null]",
        f"[[{record_json}]]",
        f'[{record_json}, {{"title": "b',
        "[{'title': 'a'}]",
        '[{"title": 01}]',
        '[{"title": Infinity}]',
        "[{1: 2}]",
        f"[{record_json}][{record_json}]",
    ]
    assert collect_unpacked_records(
        spark, f" [{record_json}, {{}}]\n", *malformed_payloads
    ) == [(0, 1, "a"), (0, 2, None)]


def test_unpacking_rejects_json_injection_into_envelope(spark):
    suffixes = [
        ', "metrics": {"n": 1}',
        ',"complete":true} junk',
        ',"records":[{"title":"b"}]',
        "] junk",
        '], "x": [1',
        ", []",
    ]
    payloads = [f'[{{"title":"a"}}]{suffix}' for suffix in suffixes]
    assert collect_unpacked_records(spark, *payloads) == []
    messages_df = make_df(
        spark, "handoff_payloads", [{"payload": payload} for payload in payloads]
    )
    assert find_unreadable_messages(messages_df).count() == len(payloads)


def test_long_string_with_many_escapes_is_fully_parsed(spark):
    assert collect_unpacked_records(
        spark, '[{"title": "' + r"a\n" * 200_000 + '"}]'
    ) == [(0, 1, "a\n" * 200_000)]


@pytest.mark.parametrize(
    ("body", "encoding"),
    [
        (b"\xef\xbb\xbf<meta charset=iso-8859-1>\xc3\xb3", "utf-8"),
        (b"\xef\xbb\xbf\xf3", "windows-1252"),
        (b'<META content="text/html; CHARSET=ISO-8859-1">\xc3\xb3', "iso-8859-1"),
        (b"<meta charset=iso-8859-15>\xc3\xb3", "utf-8"),
        (b"<!-- <meta charset=iso-8859-1> -->\xc3\xb3", "utf-8"),
        (b" " * 1024 + b"<meta charset=iso-8859-1>\xc3\xb3", "utf-8"),
        (b"<meta charset='utf-8'>\x93\xf3\x80", "windows-1252"),
        (b"<meta charset='windows-1252'>\xe2\x80\x9d", "utf-8"),
        (b"\x81\x93", "iso-8859-1"),
    ],
)
def test_decode_pages_uses_first_valid_encoding(spark, body, encoding):
    files_df = make_df(spark, "page_files", [{"body": body}])
    assert collect_sorted_tuples(decode_pages(files_df), "encoding", "html") == [
        (encoding, body.decode(encoding))
    ]


def test_invalid_utf8_page_does_not_affect_other_pages(spark):
    files_df = make_df(
        spark, "page_files", [{"body": PAGE.encode(e)} for e in ("utf-8", "cp1252")]
    )
    pages_df = files_df.coalesce(1).select(col("body").cast("string").alias("html"))
    titles = collect_sorted_tuples(parse_rows(pages_df, LISTING_TABLE), "raw_title")
    assert titles == [
        ("Resolución “1” de 2022",),
        ("Resoluci\ufffdn \ufffd1\ufffd de 2022",),
    ]


def test_title_limit_keywords_and_codes_are_configurable(spark):
    row = {"entity": "Faros", "scraped_at": day(0), "href": "/a", "date_cell": "hoy"}
    titles = ("LEY", "Otra", "Larga")
    cells_df = make_df(
        spark, "listing_cells", [row | {"raw_title": title} for title in titles]
    )
    settings = ExtractionSettings(
        max_title_length=4,
        type_keywords={"ley": 1},
        default_rtype_id=2,
        classification_id=3,
    )
    records_df = cells_to_records(
        cells_df, make_df(spark, "agencies", []), settings=settings
    )
    codes = collect_sorted_tuples(records_df, "title", "rtype_id", "classification_id")
    assert codes == [("LEY", 1, 3), ("Otra", 2, 3)]


def test_live_pages_are_requested_once_and_saved_for_extraction(spark, tmp_path):
    runs = [{"run_id": 1, "entity": "Faros", "started_at": day(0), "num_pages": 4}]
    data_dir = write_tables(tmp_path / "data", agencies=[AGENCY], crawl_runs=runs)
    body = PAGE.encode("cp1252")

    def fake_transport(url: str, timeout: float):
        (tmp_path / f"{uuid.uuid4()}.request").write_text(f"{url} {timeout}")
        if url.endswith("page=1"):
            raise TimeoutError("too slow")
        return (503 if url.endswith("page=2") else 200), body

    pages_df = fetch_live_sites(
        spark, data_dir, LiveSites(fake_transport, connections=2)
    )
    assert collect_sorted_tuples(
        pages_df, "page_num", "http_status", "outcome", "error", "html"
    ) == [
        (0, 200, "ok", None, PAGE),
        (1, None, "no_response", "TimeoutError: too slow", None),
        (2, 503, "http_error", None, None),
        (3, 200, "ok", None, PAGE),
    ]
    records_df = extract_records(pages_df, read_table(spark, data_dir, "agencies"))
    assert [
        page_num
        for _, page_num in collect_sorted_tuples(records_df, "page_id", "page_num")
    ] == [0, 3]
    request_counts = Counter(file.read_text() for file in tmp_path.glob("*.request"))
    suffixes = ["", "&page=1", "&page=2", "&page=3"]
    assert request_counts == {
        f"https://f.example/?a{suffix} 15.0": 1 for suffix in suffixes
    }


class FakeResponse(io.BytesIO):
    status, length = 200, None


class EndlessResponse(FakeResponse):
    def read1(self, size):
        time.sleep(0.01)
        return b"x"


def test_http_get_percent_encodes_url_and_forwards_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        return FakeResponse(f"{request.full_url} {timeout}".encode())

    monkeypatch.setattr(download, "urlopen", fake_urlopen)
    response = download.http_get("https://f.example/ó?a=%5B b", 15)
    assert response == (200, b"https://f.example/%C3%B3?a=%5B%20b 15")


def test_http_get_returns_error_status(monkeypatch):
    def fake_urlopen(request, timeout):
        raise HTTPError(request.full_url, 404, "Not Found", {}, None)

    monkeypatch.setattr(download, "urlopen", fake_urlopen)
    assert download.http_get("https://f.example/", 15) == (404, None)


def test_http_get_times_out_on_endless_response(monkeypatch):
    monkeypatch.setattr(download, "urlopen", lambda request, timeout: EndlessResponse())
    with pytest.raises(TimeoutError):
        download.http_get("https://f.example/", 0.05)


class FakeConnection(io.RawIOBase):
    """Simulate a connection from a sequence of byte chunks and delays in seconds."""

    def __init__(self, events):
        self.events = iter(events)

    def readable(self):
        return True

    def readinto(self, buffer):
        for event in self.events:
            if isinstance(event, bytes):
                buffer[: len(event)] = event
                return len(event)
            time.sleep(event)
        return 0


@pytest.mark.parametrize(
    ("events", "error"),
    [
        ([b"Content-Length: 4\r\n\r\nbody"], None),
        ([*[0.3, b"A: b\r\n"] * 20, b"\r\n"], "TimeoutError"),
        ([b"\r\nbody", 6], "TimeoutError"),
        ([b"Content-Length: 5000\r\n\r\nshort body"], "IncompleteRead"),
        ([b"Transfer-Encoding: chunked\r\n\r\n4\r\nbody\r\n"], "IncompleteRead"),
    ],
    ids=[
        "whole",
        "slow headers",
        "stalled last read",
        "short body",
        "missing last chunk",
    ],
)
def test_timed_out_or_truncated_response_yields_error_row(monkeypatch, events, error):
    def fake_urlopen(request, timeout):
        socket_file = io.BufferedReader(
            FakeConnection([b"HTTP/1.1 200 OK\r\n", *events])
        )
        response = HTTPResponse(Mock(makefile=lambda mode: socket_file))
        response.begin()
        return response

    monkeypatch.setattr(download, "urlopen", fake_urlopen)
    request_batch = pa.record_batch({"url": ["https://f.example/"]})
    start_time = time.monotonic()
    (row,) = next(
        download.download([request_batch], download.http_get, 0.5)
    ).to_pylist()
    assert time.monotonic() - start_time < 3
    assert (row["error"] and row["error"].split(":")[0]) == error
    assert (row["http_status"], row["body"]) == (
        (None, None) if error else (200, b"body")
    )


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="http"):
        download.http_get("file:///etc/hostname", 15)


def test_only_small_scans_are_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        repartition_small_scan(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_scan(large_df) is large_df
