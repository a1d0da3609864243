"""Check that each query with a DuckDB SQL reference returns the same columns, types and rows."""

from __future__ import annotations

import pytest

from lexharvest.queries import (
    dry_runs,
    dry_runs_sql,
    extraction,
    extraction_sql,
    losses,
    losses_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    validation,
    validation_sql,
)
from tests.support.tables import assert_matches_sql

SQL_BY_QUERY = {
    extraction.page_urls: extraction_sql.PAGE_URLS,
    extraction.fetch_listing_pages: extraction_sql.FETCH_LISTING_PAGES,
    extraction.clean_cell_text: extraction_sql.CLEAN_CELL_TEXT,
    extraction.normalize_listing_dates: extraction_sql.NORMALIZE_LISTING_DATES,
    extraction.cells_to_records: extraction_sql.CELLS_TO_RECORDS,
    validation.conform_handoff_records: validation_sql.CONFORM_HANDOFF_RECORDS,
    validation.coerce_fields: validation_sql.COERCE_FIELDS,
    validation.validate_records: validation_sql.VALIDATE_RECORDS,
    validation.validation_metrics: validation_sql.VALIDATION_METRICS,
    validation.quarantine_invalid_records: validation_sql.QUARANTINE_INVALID_RECORDS,
    validation.revalidate_store: validation_sql.REVALIDATE_STORE,
    validation.recover_encoded_links: validation_sql.RECOVER_ENCODED_LINKS,
    validation.lenient_timestamps: validation_sql.LENIENT_TIMESTAMPS,
    dry_runs.load_outcomes: dry_runs_sql.LOAD_OUTCOMES,
    dry_runs.load_preview: dry_runs_sql.LOAD_PREVIEW,
    dry_runs.load_stats: dry_runs_sql.LOAD_STATS,
    dry_runs.inserted_profile: dry_runs_sql.INSERTED_PROFILE,
    dry_runs.dedup_keep_first: dry_runs_sql.DEDUP_KEEP_FIRST,
    dry_runs.column_limit_violations: dry_runs_sql.COLUMN_LIMIT_VIOLATIONS,
    reports.export_regulations: reports_sql.EXPORT_REGULATIONS,
    reports.export_components: reports_sql.EXPORT_COMPONENTS,
    reports.export_both_limited: reports_sql.EXPORT_BOTH_LIMITED,
    reports.export_summary: reports_sql.EXPORT_SUMMARY,
    reports.store_overview: reports_sql.STORE_OVERVIEW,
    reports.latest_regulations: reports_sql.LATEST_REGULATIONS,
    reports.latest_components: reports_sql.LATEST_COMPONENTS,
    reports.last_ids_per_entity: reports_sql.LAST_IDS_PER_ENTITY,
    reports.high_water_marks: reports_sql.HIGH_WATER_MARKS,
    reports.monthly_publications: reports_sql.MONTHLY_PUBLICATIONS,
    upkeep.link_integrity_audit: upkeep_sql.LINK_INTEGRITY_AUDIT,
    upkeep.reclassify_store: upkeep_sql.RECLASSIFY_STORE,
    upkeep.document_identity_clusters: upkeep_sql.DOCUMENT_IDENTITY_CLUSTERS,
    upkeep.amendment_chains: upkeep_sql.AMENDMENT_CHAINS,
    upkeep.repair_missing_links: upkeep_sql.REPAIR_MISSING_LINKS,
    upkeep.compact_stored_duplicates: upkeep_sql.COMPACT_STORED_DUPLICATES,
    upkeep.upsert_changed_summaries: upkeep_sql.UPSERT_CHANGED_SUMMARIES,
    losses.site_health: losses_sql.SITE_HEALTH,
    losses.unreadable_handoffs: losses_sql.UNREADABLE_HANDOFFS,
    losses.jammed_gates: losses_sql.JAMMED_GATES,
    losses.misspelt_entities: losses_sql.MISSPELT_ENTITIES,
    losses.numbering_gaps: losses_sql.NUMBERING_GAPS,
    losses.dangling_citations: losses_sql.DANGLING_CITATIONS,
    streams.stream_load_records: streams_sql.STREAM_LOAD_RECORDS,
    streams.stream_validate_handoffs: streams_sql.STREAM_VALIDATE_HANDOFFS,
    streams.stream_validation_metrics: streams_sql.STREAM_VALIDATION_METRICS,
    streams.stream_run_progress: streams_sql.STREAM_RUN_PROGRESS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, on_every_folder, query):
    on_every_folder(
        lambda folder: assert_matches_sql(
            query(spark, folder), folder, SQL_BY_QUERY[query]
        )
    )
