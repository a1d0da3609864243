"""HTTP downloads that run on executors. Pickled by value with the tasks, like ``markup``."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from http.client import HTTPException, IncompleteRead
from threading import Thread
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa

# Takes a URL and a timeout in seconds, and returns the HTTP status and the body.
Transport = Callable[[str, float], tuple[int, bytes | None]]

RESPONSE_SCHEMA = pa.schema(
    [("http_status", pa.int32()), ("body", pa.binary()), ("error", pa.string())]
)

_PAGES_PER_BATCH = 64
_CHUNK_BYTES = 1 << 16


def http_get(url: str, timeout: float) -> tuple[int, bytes | None]:
    """GET ``url`` without retries, allowing ``timeout`` seconds from DNS lookup to the last byte.

    Socket timeouts reset on every read and redirect and do not cover DNS lookup, so the request
    runs in a daemon thread. On timeout, that thread is left to finish in the background.

    Raises:
        TimeoutError: if the response is not complete within the timeout.
        IncompleteRead: if the body is shorter than its declared length.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an http(s) address")
    future = Future()

    def send_request() -> None:
        try:
            future.set_result(_read_response(url, timeout))
        except Exception as error:
            future.set_exception(error)

    thread = Thread(target=send_request, daemon=True)
    thread.start()
    thread.join(timeout)
    if not future.done():
        raise TimeoutError(f"no complete response within {timeout} s")
    return future.result()


def _read_response(url: str, timeout: float) -> tuple[int, bytes | None]:
    deadline = time.monotonic() + timeout
    request = Request(
        quote(url, safe="%:/?#[]@!$&'()*+,;="), headers={"User-Agent": "lexharvest"}
    )
    try:
        with urlopen(request, timeout=timeout) as response:
            body = bytearray()
            while chunk := response.read1(_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete response within {timeout} s")
                body += chunk
            if response.length:
                raise IncompleteRead(bytes(body), response.length)
            return response.status, bytes(body)
    except HTTPError as http_error:
        return http_error.code, None


def download(
    requests: Iterator[pa.RecordBatch], transport: Transport, timeout: float
) -> Iterator[pa.RecordBatch]:
    """Fetch each ``url`` and add ``RESPONSE_SCHEMA`` columns, in small batches to limit memory."""

    def fetch(url: str) -> tuple[int | None, bytes | None, str | None]:
        try:
            return *transport(url, timeout), None
        except (OSError, HTTPException, ValueError) as error:
            return None, None, f"{type(error).__name__}: {error}"

    for batch in requests:
        for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
            pages = batch.slice(offset, _PAGES_PER_BATCH)
            columns = zip(*map(fetch, pages["url"].to_pylist()), strict=True)
            for field, values in zip(RESPONSE_SCHEMA, columns, strict=True):
                pages = pages.append_column(field, pa.array(values, field.type))
            yield pages
