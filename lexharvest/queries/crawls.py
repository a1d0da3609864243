"""Jobs for page ingestion, new-content checks and crawl history analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lexharvest.operators import crawl_history, gate, gate_history
from lexharvest.operators.extraction import summarize_pages
from lexharvest.operators.validation import validate
from lexharvest.plans import ingest, whole_listings
from lexharvest.plans.load import COUNTERS
from lexharvest.queries.inputs import listing_pages, page_records, create_working_store
from lexharvest.rules import load_rules
from lexharvest.sinks.store import Store
from lexharvest.sources.sites import SCHEDULED_MAX_PAGES, RecordedPageSource
from lexharvest.sources.tables import read_table


def _valid_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(page_records(spark, data_dir), load_rules())


def ingest_listings(
    spark: SparkSession,
    data_dir: str,
    rule_file: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Run the main ingestion job: extract, validate and load records from the listing pages.

    Loads into a copy of the store by default. Reports each stage's counters and returns the
    inserted regulations with their component links.
    """
    pages = listing_pages(spark, data_dir)
    agencies = read_table(spark, data_dir, "agencies")
    store = store or create_working_store(spark, data_dir)
    result = ingest.ingest(pages, agencies, load_rules(rule_file), store)
    result.report()
    return result.added()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and save each entity's counters, sample records and inserted-row profile."""
    pages = listing_pages(spark, data_dir)
    agencies = read_table(spark, data_dir, "agencies")
    store = create_working_store(spark, data_dir)
    return ingest.ingest(pages, agencies, load_rules(), store).full_report()


def repeat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion twice and return per-entity counters. The second attempt inserts nothing."""
    pages = listing_pages(spark, data_dir)
    agencies = read_table(spark, data_dir, "agencies")
    store = create_working_store(spark, data_dir)

    def run_ingest(attempt: int) -> DataFrame:
        stats = ingest.ingest(pages, agencies, load_rules(), store).plan.stats()
        return stats.select(lit(attempt).alias("attempt"), "entity", *COUNTERS)

    return run_ingest(1).unionByName(run_ingest(2))


def crawl_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every scheduled crawl from URL generation through loading, and return its counters."""
    return ingest.crawl_and_ingest(
        read_table(spark, data_dir, "crawl_runs"),
        RecordedPageSource(listing_pages(spark, data_dir)),
        read_table(spark, data_dir, "agencies"),
        load_rules(),
        create_working_store(spark, data_dir),
        max_pages=SCHEDULED_MAX_PAGES,
    )


def backfill_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing documents from all pages of each agency's latest recorded listing."""
    return whole_listings.backfill(
        read_table(spark, data_dir, "agencies"),
        RecordedPageSource.latest(read_table(spark, data_dir, "listing_pages")),
        load_rules(),
        create_working_store(spark, data_dir),
    )


def gated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the runs that are forced or have new content, and return each run's outcome."""
    return ingest.gated_ingest(
        read_table(spark, data_dir, "crawl_runs"),
        listing_pages(spark, data_dir),
        read_table(spark, data_dir, "agencies"),
        load_rules(),
        create_working_store(spark, data_dir),
    )


def gated_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe each run's first pages, then fetch and load the rest only if there is new content."""
    return ingest.gated_crawl(
        read_table(spark, data_dir, "crawl_runs"),
        RecordedPageSource(listing_pages(spark, data_dir)),
        read_table(spark, data_dir, "agencies"),
        load_rules(),
        create_working_store(spark, data_dir),
    )


def new_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's first three pages for content newer than the store's watermark."""
    checked_runs = gate.check_runs_for_new_content(
        read_table(spark, data_dir, "crawl_runs"),
        summarize_pages(listing_pages(spark, data_dir)),
        read_table(spark, data_dir, "regulations"),
    )
    return checked_runs.select(*gate.RUN_KEY, "mark", "newest_seen", "has_new_content")


def gate_missed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day and backdated documents missed by the new-content check, for backfilling."""
    return gate_history.find_missed_documents(
        read_table(spark, data_dir, "crawl_runs"),
        page_records(spark, data_dir),
        read_table(spark, data_dir, "regulations"),
        load_rules(),
    )


def replay_gated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the new-content check on every run, advancing the watermark after each loaded run."""
    return gate_history.replay_runs(
        read_table(spark, data_dir, "crawl_runs"),
        page_records(spark, data_dir),
        read_table(spark, data_dir, "regulations"),
        load_rules(),
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and rows that reach each stage from fetching to loading, per entity."""
    return crawl_history.compute_ingestion_funnel(
        listing_pages(spark, data_dir),
        read_table(spark, data_dir, "agencies"),
        read_table(spark, data_dir, "regulations"),
        load_rules(),
    )


def record_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each document was first and last seen, how often, and if its summary changed."""
    return crawl_history.build_document_history(_valid_page_records(spark, data_dir))


def run_listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents added, retained and removed since the entity's previous run."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return crawl_history.count_listing_changes(
        runs, _valid_page_records(spark, data_dir)
    )


def crawl_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new documents by page depth, to help choose how many pages to crawl."""
    return crawl_history.count_new_documents_by_depth(
        read_table(spark, data_dir, "listing_pages"),
        _valid_page_records(spark, data_dir),
        read_table(spark, data_dir, "regulations"),
    )


def layout_break_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site layout changes: consecutive runs whose pages had rows but yielded no records."""
    summaries = summarize_pages(listing_pages(spark, data_dir))
    return crawl_history.detect_layout_breaks(
        read_table(spark, data_dir, "crawl_runs"), summaries
    )
