"""The queries that parse HTML or take rules as data agree with a brute-force model."""

from __future__ import annotations

import pytest

from lexharvest.queries import crawls, dry_runs, extraction, streams, validation
from lexharvest.schemas import TABLES
from tests.support.model import model_of
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    read_rows,
    settings,
    write_tables,
)

QUERIES = [
    extraction.parse_listing_rows,
    extraction.parse_rows_by_selector,
    extraction.extract_records,
    extraction.extract_from_page_files,
    extraction.extraction_rejects,
    extraction.extraction_stats,
    validation.validate_by_rule_sets,
    validation.rule_change_impact,
    dry_runs.merge_sources,
    crawls.ingest_listings,
    crawls.load_report,
    crawls.backfill_listings,
    crawls.repeat_load,
    crawls.crawl_and_ingest,
    crawls.gated_ingest,
    crawls.gated_crawl,
    crawls.new_content_check,
    crawls.gate_missed_records,
    crawls.replay_gated_runs,
    crawls.ingest_funnel,
    crawls.record_sightings,
    crawls.run_listing_diff,
    crawls.crawl_depth_yield,
    crawls.layout_break_alerts,
    streams.stream_new_content,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_the_model(spark, on_every_folder, query):
    def check(folder: str) -> None:
        expected = getattr(model_of(folder), query.__name__)()
        assert_same_rows(query(spark, folder), list(expected))

    on_every_folder(check)


def test_a_crawl_counts_the_same_against_a_huge_store(
    spark, awkward_dir, tmp_path, monkeypatch
):
    """The load then reads only its own entities, but runs that found nothing have a count too."""
    monkeypatch.setattr("lexharvest.plans.load.PREFILTER_RATIO", 0)
    monkeypatch.setattr("lexharvest.primitives.relational.MIN_HOT_ROWS", 0)
    tables = {name: read_rows(awkward_dir, name) for name in TABLES}
    tables["listing_pages"] = [
        row for row in tables["listing_pages"] if row["entity"] == "Faros"
    ]
    folder = write_tables(tmp_path, **tables)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        counters = crawls.crawl_and_ingest(spark, folder)
        assert_same_rows(counters, list(model_of(folder).crawl_and_ingest()))
