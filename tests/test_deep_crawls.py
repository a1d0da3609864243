"""Tests for deep crawls and page pruning against a synthetic site."""

from __future__ import annotations

import re

import pytest

from lexharvest.plans.whole_listings import backfill
from lexharvest.queries import crawls, extraction
from lexharvest.rules import load_rules
from lexharvest.sinks.store import parquet_store
from lexharvest.sources import listings
from lexharvest.sources.sites import LiveSites, RecordedPageSource
from tests.support.tables import (
    day,
    make_df,
    regulation,
    collect_sorted_tuples,
    write_tables,
)

AGENCY = {
    "entity": "Faros",
    "origin": "https://f.example",
    "listing_url": "https://f.example/?a",
}


def make_page(run_id: int, page_num: int, published: int = 0) -> dict:
    """Build a recorded page with one document, using the page ID as its title."""
    page_id = 1000 * run_id + page_num
    html = f"""<tbody><tr><td class="views-field views-field-title"><a href="/a">{page_id}</a></td>
        <td class="views-field views-field-field-fecha--1">{day(published)}</td>"""
    url = AGENCY["listing_url"] + (f"&page={page_num}" if page_num else "")
    metadata = {"page_id": page_id, "run_id": run_id, "page_num": page_num, "url": url}
    return metadata | {
        "entity": "Faros",
        "fetched_at": day(900),
        "http_status": 200,
        "html": html,
    }


def run(run_id: int, num_pages: int) -> dict:
    return {
        "run_id": run_id,
        "entity": "Faros",
        "started_at": day(900),
        "num_pages": num_pages,
    }


def test_page_limit_applies_only_to_scheduled_runs(spark, tmp_path):
    tables = {
        "agencies": [AGENCY],
        "listing_pages": [make_page(1, n) for n in range(40)],
    }
    input_dir = write_tables(tmp_path, crawl_runs=[run(1, 40), run(2, 1)], **tables)
    assert extraction.page_urls(spark, input_dir).count() == 41
    assert collect_sorted_tuples(
        crawls.gated_crawl(spark, input_dir), "records_inserted"
    ) == [(0,), (40,)]
    live_df = extraction.fetch_live_sites(
        spark, input_dir, LiveSites(lambda url, timeout: (200, b""))
    )
    assert live_df.select("page_id").distinct().count() == 41
    assert extraction.fetch_listing_pages(spark, input_dir).count() == 26


@pytest.mark.parametrize(
    ("query", "bound"),
    [(crawls.gated_ingest, 99), (crawls.gated_crawl, 99), (crawls.gated_crawl, 0)],
)
def test_parses_pages_once_and_prunes_deep_pages_of_skipped_runs(
    spark, tmp_path, monkeypatch, query, bound
):
    parse_log = tmp_path / "parsed.txt"

    class SpyRowCutter(listings.RowCutter):
        def cut(self, html):
            with parse_log.open("a") as file:
                file.write(html)
            return super().cut(html)

    monkeypatch.setattr(listings, "RowCutter", SpyRowCutter)
    monkeypatch.setattr("lexharvest.primitives.relational.MAX_BROADCAST_KEYS", bound)
    input_dir = write_tables(
        tmp_path / "data",
        agencies=[AGENCY],
        crawl_runs=[run(1, 5), run(2, 5)],
        listing_pages=[
            make_page(run_id, n, published=run_id)
            for run_id in (1, 2)
            for n in range(7)
        ],
        regulations=[regulation(1, created_at=day(1))],
    )
    assert collect_sorted_tuples(
        query(spark, input_dir), "run_id", "records_inserted"
    ) == [(1, 0), (2, 5)]
    parsed_page_ids = sorted(map(int, re.findall(r">(\d+)</a>", parse_log.read_text())))
    assert parsed_page_ids == [1000, 1001, 1002, 2000, 2001, 2002, 2003, 2004]


@pytest.mark.parametrize(
    ("barren_pages", "walked", "inserted"), [(1, 6, 5), (3, 50, 45)]
)
def test_backfill_continues_past_short_gaps(
    spark, tmp_path, barren_pages, walked, inserted
):
    recorded_pages = [make_page(1, n) for n in range(60) if n not in (5, 6, 47, 48, 49)]
    page_source = RecordedPageSource.latest(
        make_df(spark, "listing_pages", recorded_pages)
    )
    agencies_df = make_df(spark, "agencies", [AGENCY])
    store = parquet_store(spark, str(tmp_path))
    for expected in (inserted, 0):
        stats_df = backfill(agencies_df, page_source, load_rules(), store, barren_pages)
        assert collect_sorted_tuples(stats_df, "pages_walked", "inserted") == [
            (walked, expected)
        ]
    assert store.links.read().count() == inserted
