"""Fetch pages for crawl runs from live sites or recorded responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    localtimestamp,
    min_by,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from lexharvest.functions.links import build_page_url
from lexharvest.primitives.relational import prefilter
from lexharvest.schemas import INT, STRING, build_struct
from lexharvest.session import set_default_arrow_batch_size
from lexharvest.sources import download
from lexharvest.sources.encodings import decode_pages
from lexharvest.sources.listings import FIRST_ERROR_STATUS, successful_page_html
from lexharvest.workspace import checkpoint, save_table

cloudpickle.register_pickle_by_value(download)

# Default page count per run and timeout per page.
DEFAULT_PAGES = 9
TIMEOUT_SECONDS = 15.0

# Page limit for scheduled runs. Other crawls have no limit.
SCHEDULED_MAX_PAGES = 25

# Live page ids are ordered by run and page number, as long as they fit in 64 bits.
_IDS_PER_RUN = 1 << 20

PageParser = Callable[[Column], Column]


def requested_pages() -> Column:
    """Return the number of pages requested by a ``crawl_runs`` row."""
    return coalesce("num_pages", lit(DEFAULT_PAGES))


def planned_pages(max_pages: int | None = None) -> Column:
    """Return the requested page count, clamped to at least 1 and at most ``max_pages``, if set."""
    return least(greatest(requested_pages(), lit(1)), lit(max_pages))


def build_page_requests(listings: DataFrame, start: Column, end: Column) -> DataFrame:
    """Build one request per page in ``[start, end)`` for each row's ``listing_url``."""
    passthrough_cols = [name for name in listings.columns if name != "listing_url"]
    url = build_page_url(col("listing_url"), col("page_num"))
    pages = listings.withColumn("page_num", explode(sequence(start, end - 1)))
    return pages.select(*passthrough_cols, "page_num", url.alias("url"))


def plan_requests(
    runs: DataFrame, agencies: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return one request per page: ``run_id``, ``entity``, ``started_at``, ``page_num``, ``url``.

    All requested pages are included unless ``max_pages`` is set. Runs for an unknown agency have
    no listing URL and produce no requests.
    """
    listings = runs.join(agencies, "entity").select(
        "run_id", "entity", "started_at", "num_pages", "listing_url"
    )
    return build_page_requests(listings, lit(0), planned_pages(max_pages)).drop(
        "num_pages"
    )


class PageSource(Protocol):
    """A source of responses to page requests."""

    def respond(self, requests: DataFrame, read: PageParser) -> DataFrame:
        """Return one row per request with ``page_id``, ``fetched_at``, ``http_status``, ``content``."""


@dataclass(frozen=True)
class RecordedPageSource:
    """Serves recorded responses from a ``listing_pages`` table. Only requested pages are parsed.

    Attributes:
        address: the join keys between requests and recorded responses. If several responses
            match, the one with the lowest ``page_id`` is used.
    """

    pages: DataFrame
    address: tuple[str, ...] = ("run_id", "entity", "url")

    @classmethod
    def latest(cls, pages: DataFrame) -> RecordedPageSource:
        """Build a source of the latest response per entity and URL across runs, even if failed."""
        latest_id = F.max(struct("fetched_at", "page_id"))["page_id"].alias("page_id")
        latest_ids_df = save_table(
            pages.groupBy("entity", "url").agg(latest_id).select("page_id")
        )
        return cls(
            save_table(pages.join(latest_ids_df, "page_id", "left_semi")),
            ("entity", "url"),
        )

    def respond(self, requests: DataFrame, read: PageParser) -> DataFrame:
        join_keys = list(self.address)
        matched_df = prefilter(self.pages, requests, join_keys, requests.count())
        if matched_df is self.pages:
            matched_df = self.pages.join(requests, join_keys, "left_semi")
        response = struct("page_id", "fetched_at", "http_status", "content")
        deduplicated_df = (
            matched_df.withColumn("content", read(successful_page_html()))
            .groupBy(join_keys)
            .agg(min_by(response, "page_id").alias("_first"))
        )
        # Force a sort-merge join: pages compress so well that Spark could wrongly broadcast them.
        return requests.join(
            deduplicated_df.select(*join_keys, "_first.*").hint("merge"),
            join_keys,
            "left",
        )


@dataclass(frozen=True)
class LiveSites:
    """Fetches pages over HTTP. If a request gets no response, ``error`` holds the reason.

    Attributes:
        transport: sends one request; replace it to add headers, a proxy or a rate limit.
        connections: the maximum number of concurrent requests; defaults to one per core.
    """

    transport: download.Transport = download.http_get
    timeout: float = TIMEOUT_SECONDS
    connections: int | None = None

    def respond(self, requests: DataFrame, read: PageParser) -> DataFrame:
        num_partitions = (
            self.connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        schema = build_struct(
            requests.schema, http_status=INT, body=BinaryType(), error=STRING
        )
        page_offset = when(col("page_num") < _IDS_PER_RUN, col("page_num"))
        ordered_id = try_add(try_multiply("run_id", lit(_IDS_PER_RUN)), page_offset)
        responses = (
            requests.repartition(num_partitions, "run_id", "page_num")
            .mapInArrow(
                partial(
                    download.download, transport=self.transport, timeout=self.timeout
                ),
                schema,
            )
            .withColumn("page_id", coalesce(ordered_id, xxhash64("run_id", "page_num")))
            .withColumn("fetched_at", localtimestamp())
        )
        # Checkpoint eagerly so that later actions or executor loss do not resend the requests.
        pages = decode_pages(checkpoint(responses))
        return pages.withColumn("content", read(successful_page_html())).drop(
            "html", "encoding"
        )


def fetch_pages(
    requests: DataFrame, source: PageSource, read: PageParser = lambda html: html
) -> DataFrame:
    """Fetch each planned page once; ``outcome`` is ``ok``, ``http_error`` or ``no_response``.

    Args:
        read: derives ``content`` from the page's HTML, which is null unless the outcome is ``ok``.
            It is applied early, so a parser with small output avoids shuffling the full HTML.
    """
    set_default_arrow_batch_size(requests.sparkSession)
    status = col("http_status")
    outcome = (
        when(status.isNull(), "no_response")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .otherwise("ok")
    )
    return source.respond(requests, read).withColumn("outcome", outcome)
