"""Tests that each task buffers a bounded amount of HTML in Python, using padded synthetic pages."""

from __future__ import annotations

import gc
import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, lit

from lexharvest.queries import crawls, dry_runs, extraction, streams
from lexharvest.sources import listings, markup
from tests.support.tables import day, make_df, collect_sorted_tuples, write_tables
from tests.test_deep_crawls import AGENCY, make_page, run

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20
PADDING = f"<!--{'x' * 600_000}-->"


@pytest.fixture
def session(spark):
    """Return a new Spark session, isolated from other tests' config changes."""
    return spark.newSession()


@pytest.fixture(scope="module")
def run_ids(spark) -> range:
    """Return enough run IDs for each task to process several pages."""
    return range(1, 6 * spark.sparkContext.defaultParallelism + 1)


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory, run_ids) -> str:
    """Write a dataset with one large page per run and strictly increasing document dates."""
    pages = [make_page(run_id, 0, published=run_id) for run_id in run_ids]
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        agencies=[AGENCY],
        crawl_runs=[run(run_id, 1) for run_id in run_ids],
        listing_pages=[page | {"html": PADDING + page["html"]} for page in pages],
    )


@pytest.fixture
def in_bounded_memory(session, heavy_dir, tmp_path, monkeypatch):
    """Return a helper that collects a query's columns and asserts page batch sizes are bounded."""
    size_log = tmp_path / "held.txt"

    class SpyRowCutter(listings.RowCutter):
        chars = 0

        def cut(self, html):
            self.chars += len(html)
            with size_log.open("a") as file:
                file.write(f"{self.chars}\n")
            return super().cut(html)

    def run_query(query, *columns: str) -> list[tuple]:
        rows = collect_sorted_tuples(query(session, heavy_dir), *columns)
        assert max(map(int, size_log.read_text().split())) <= MEGABYTE
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == str(2 * MEGABYTE)
        return rows

    monkeypatch.setattr(listings, "RowCutter", SpyRowCutter)
    return run_query


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([], [[]]),
        ([0, 5, 0], [[0, 5, 0]]),
        ([MEGABYTE - 1, 1, 1], [[MEGABYTE - 1, 1], [1]]),
        ([3 * MEGABYTE, 1, 2, 2 * MEGABYTE], [[3 * MEGABYTE], [1, 2], [2 * MEGABYTE]]),
    ],
)
def test_batch_pages_preserves_order_without_splitting_pages(lengths, expected):
    batches = markup.batch_pages("x" * length for length in lengths)
    assert [list(map(len, batch)) for batch in batches] == expected


def test_parser_is_freed_without_garbage_collection():
    parser = markup.RowCutter(listings.LISTING_TABLE)
    assert len(parser.cut(make_page(1, 0)["html"])) == 1
    parser_ref = weakref.ref(parser)
    gc.disable()
    try:
        del parser
        assert parser_ref() is None
    finally:
        gc.enable()


def test_parse_rows_limits_arrow_batch_size(session):
    @arrow_udf("bigint")
    def batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    html = concat(lit(PADDING + make_page(1, 0)["html"]), "id")
    pages_df = session.range(20, numPartitions=1).select(html.alias("html"))
    assert listings.parse_rows(pages_df, listings.LISTING_TABLE).count() == 20
    assert pages_df.select(F.max(batch_bytes("html"))).first()[0] < 3 * MEGABYTE


def test_preserves_user_configured_batch_size(session):
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    assert (
        listings.parse_listings(
            make_df(session, "listing_pages", [make_page(1, 0)])
        ).count()
        == 1
    )
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_replay_gated_runs_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(
        crawls.replay_gated_runs, "run_id", "records_inserted", "mark_after"
    )
    assert rows == [(run_id, 1, day(run_id)) for run_id in run_ids]


def test_load_report_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(crawls.load_report, "section", "item", "amount")
    counts = {
        item: amount for section, item, amount in rows if section == "counts" and amount
    }
    assert counts == dict.fromkeys(["processed", "inserted", "links_new"], len(run_ids))


def test_merge_sources_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(
        dry_runs.merge_sources, "created_at", "first_source", "copies"
    )
    assert rows == [(day(run_id), "pages", 1) for run_id in run_ids]


def test_ingest_listings_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(
        crawls.ingest_listings, "id", "created_at", "components_id"
    )
    assert rows == [(run_id, day(run_id), 7) for run_id in run_ids]


def test_extract_records_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(extraction.extract_records, "page_id", "row_num", "title")
    assert rows == [(1000 * run_id, 1, str(1000 * run_id)) for run_id in run_ids]


def test_gated_crawl_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(
        crawls.gated_crawl, "run_id", "pages_requested", "records_inserted"
    )
    assert rows == [(run_id, 1, 1) for run_id in run_ids]


def test_record_sightings_uses_bounded_memory(in_bounded_memory, run_ids):
    rows = in_bounded_memory(
        crawls.record_sightings, "created_at", "sightings", "run_count"
    )
    assert rows == [(day(run_id), 1, 1) for run_id in run_ids]


def test_stream_new_content_uses_bounded_memory(in_bounded_memory, run_ids):
    columns = ["probed_pages", "pages_with_news", "newest_seen"]
    rows = in_bounded_memory(streams.stream_new_content, *columns)
    assert rows == [(len(run_ids), len(run_ids), day(run_ids[-1]))]
