"""Tests for the new-content gate, comparing parallel and sequential replay on adversarial runs."""

from __future__ import annotations

from functools import partial
from random import Random

import pytest

from lexharvest.operators import gate
from lexharvest.plans.ingest import gated_ingest
from lexharvest.queries.crawls import replay_gated_runs
from lexharvest.rules import load_rules
from lexharvest.sinks.store import parquet_store
from tests.support.model import ReferenceModel
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    day,
    make_df,
    regulation,
    settings,
    collect_sorted_tuples,
    with_failing_link_inserts,
    write_tables,
)


def make_page(run_id: int, page_num: int, published: int, valid: bool = True) -> dict:
    """Build a synthetic listing page with one document."""
    href = "https://example.org/a" if valid else "https://example.org/a b"
    html = f"""<tbody><tr><td class="views-field views-field-title"><a href="{href}">Ley</a></td>
        <td class="views-field views-field-field-fecha--1">{day(published)}</td>"""
    metadata = {
        "page_id": 10 * run_id + page_num,
        "run_id": run_id,
        "page_num": page_num,
    }
    return metadata | {
        "entity": "Faros",
        "fetched_at": day(900),
        "http_status": 200,
        "html": html,
    }


def run(run_id: int, forced: bool = False) -> dict:
    started_at = day(run_id // 3)
    return {
        "run_id": run_id,
        "entity": "Faros",
        "started_at": started_at,
        "force_scrape": forced,
    }


@pytest.mark.parametrize("jitter", [0, 6])
def test_replay_when_deep_pages_are_newer_than_probed_pages(spark, tmp_path, jitter):
    """Loads advance the watermark past the next runs, so each decision depends on all prior ones."""
    rng = Random(jitter)

    def random_flag() -> bool:
        return rng.randrange(50) < jitter

    def add_jitter(value: int) -> int:
        return value + rng.randint(-jitter, jitter)

    runs = [run(n, forced=random_flag()) for n in range(150)]
    probed_pages = [
        make_page(n, 0, add_jitter(n), valid=not random_flag()) for n in range(150)
    ]
    deep_pages = [
        make_page(n, 5, add_jitter(n + 2), valid=not random_flag()) for n in range(150)
    ]
    stored_rows = [regulation(1, created_at=day(4))]
    pages = probed_pages + deep_pages
    input_dir = write_tables(
        tmp_path, crawl_runs=runs, listing_pages=pages, regulations=stored_rows
    )
    expected = list(ReferenceModel(input_dir).replay_gated_runs())
    assert 20 < sum(row["content_check"] == gate.NEW_CONTENT for row in expected) < 100
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_same_rows(replay_gated_runs(spark, input_dir), expected)


def test_gate_allows_initial_load_then_skips_stale_runs_unless_forced(spark, tmp_path):
    store = parquet_store(spark, str(tmp_path))

    def run_ingest(published: list[int], forced: bool = False) -> tuple:
        runs_df = make_df(spark, "crawl_runs", [run(1, forced)])
        pages_df = make_df(
            spark,
            "listing_pages",
            [make_page(1, n, d) for n, d in enumerate(published)],
        )
        result_df = gated_ingest(
            runs_df, pages_df, make_df(spark, "agencies", []), load_rules(), store
        )
        return collect_sorted_tuples(
            result_df, "content_check", "records_scraped", "records_inserted"
        )[0]

    assert run_ingest([5]) == (gate.NEW_CONTENT, 1, 1)
    assert run_ingest([5, 4]) == (gate.NO_NEW_CONTENT, 0, 0)
    assert store.regulations.read().count() == 1
    assert run_ingest([5, 4], forced=True) == (gate.FORCED, 2, 1)


def test_retry_reuses_gate_decisions_from_failed_attempt(spark, tmp_path):
    store = parquet_store(spark, str(tmp_path / "store"))
    run_ingest = partial(
        gated_ingest,
        make_df(spark, "crawl_runs", [run(1)]),
        make_df(spark, "listing_pages", [make_page(1, 0, 5)]),
        make_df(spark, "agencies", []),
        load_rules(),
        verdicts_path=str(tmp_path / "verdicts"),
    )
    with pytest.raises(OSError, match="outage"):
        run_ingest(with_failing_link_inserts(store))
    assert collect_sorted_tuples(run_ingest(store), "content_check") == [
        (gate.NEW_CONTENT,)
    ]
    assert collect_sorted_tuples(store.links.read(), "id", "regulations_id") == [(1, 1)]
