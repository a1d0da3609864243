"""Command-line interface. Run with ``python -m lexharvest <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexharvest import schemas
from lexharvest.plans import export, maintenance, transfer, whole_listings
from lexharvest.plans.batches import (
    filter_by_entity,
    quarantine_oversize,
    validate_batch,
)
from lexharvest.plans.ingest import crawl_and_ingest, gated_crawl, gated_ingest, ingest
from lexharvest.plans.load import LoadResult, load
from lexharvest.queries import (
    crawls,
    dry_runs,
    estimates,
    extraction,
    loads,
    losses,
    reports,
    streams,
    upkeep,
    validation,
)
from lexharvest.rules import load_rules
from lexharvest.session import build_session
from lexharvest.sinks.database import Database, database_store
from lexharvest.sinks.store import Store, catalog_store, parquet_store
from lexharvest.sources.sites import LiveSites
from lexharvest.sources.tables import repartition_small_scan
from lexharvest.streaming.folders import Schedule, read_folder_stream
from lexharvest.streaming.loading import ingest_pages

_QUERY_MODULES = (
    crawls,
    extraction,
    validation,
    dry_runs,
    loads,
    reports,
    upkeep,
    losses,
    streams,
    estimates,
)
_SHOWN_ROWS = 20


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``lexharvest.queries``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_store(spark: SparkSession, location: str) -> Store:
    if location.startswith("jdbc:"):
        return database_store(Database(spark, location))
    if location.startswith("catalog:"):
        return catalog_store(spark, location.removeprefix("catalog:"))
    return parquet_store(spark, location)


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_SHOWN_ROWS, truncate=60)


def _build_report(result: LoadResult, args: argparse.Namespace) -> DataFrame:
    return result.full_report() if args.full_report else result.report()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, validate and load stored listing pages."""
    pages = repartition_small_scan(_read_table(spark, args.pages, "listing_pages"))
    agencies = _read_table(spark, args.agencies, "agencies")
    store = _open_store(spark, args.store)
    rules = load_rules(args.rules)
    if args.gate:
        runs = _read_table(spark, args.gate, "crawl_runs")
        report_df = gated_ingest(
            runs, pages, agencies, rules, store, verdicts_path=args.verdicts
        )
    else:
        report_df = _build_report(ingest(pages, agencies, rules, store), args)
    _write_or_show(report_df, args.output)


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the pages of crawl runs from the live sites, and ingest them."""
    runs = _read_table(spark, args.runs, "crawl_runs")
    agencies = _read_table(spark, args.agencies, "agencies")
    page_source = LiveSites(connections=args.connections)
    store = _open_store(spark, args.store)
    job = (
        partial(gated_crawl, verdicts_path=args.verdicts)
        if args.gate
        else crawl_and_ingest
    )
    _write_or_show(
        job(runs, page_source, agencies, load_rules(args.rules), store), args.output
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch every agency's whole listing from its live site, and load what the store lacks."""
    agencies = _read_table(spark, args.agencies, "agencies")
    store = _open_store(spark, args.store)
    page_source = LiveSites(connections=args.connections)
    rules = load_rules(args.rules)
    _write_or_show(
        whole_listings.backfill(agencies, page_source, rules, store, args.barren_pages),
        args.output,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest listing pages as they arrive in a folder."""
    pages = read_folder_stream(spark, args.pages, schemas.LISTING_PAGES)
    agencies = _read_table(spark, args.agencies, "agencies")
    store = _open_store(spark, args.store)
    schedule = Schedule(args.progress, args.every)
    ingest_pages(
        pages, agencies, load_rules(args.rules), store, schedule
    ).awaitTermination()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and load a batch of scraped records."""
    records = _read_table(spark, args.records, "scraped_records")
    if args.entity is not None:
        records = filter_by_entity(records, args.entity)
    batch = validate_batch(
        repartition_small_scan(records), load_rules(args.rules), ["record_id"]
    )
    if args.quarantine:
        batch = quarantine_oversize(batch, args.quarantine)
    result = load(batch, _open_store(spark, args.store), complete_links=True)
    _write_or_show(_build_report(result, args), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the store's CSV reports."""
    store = _open_store(spark, args.store)
    exported = export.export(
        store, args.output, args.limit, args.reports, args.single_file
    )
    if export.REGULATIONS in exported:
        _write_or_show(exported[export.REGULATIONS].summary, args.summary)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a store from its two CSV reports."""
    transfer.restore_from_exports(
        spark, args.regulations, args.links, _open_store(spark, args.store)
    )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a store, with its ids, to another; set aside the rows that break its keys or limits."""
    transfer.migrate(
        _open_store(spark, args.store), _open_store(spark, args.to), args.quarantine
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every stored regulation without a link its default link."""
    _write_or_show(
        maintenance.repair_links(_open_store(spark, args.store)).read_back(),
        args.output,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(get_builtin_queries()[args.name](spark, args.data), args.output)


# Options shared by multiple commands.
_OPTIONS = {
    "--store": {"required": True, "help": "a folder, catalog:<database> or a JDBC URL"},
    "--pages": {"required": True, "help": "Parquet listing pages"},
    "--agencies": {"required": True, "help": "Parquet agencies"},
    "--rules": {"help": "a YAML rule file; by default the packaged one"},
    "--verdicts": {
        "help": "where the gate keeps its verdicts; restart with the same folder"
    },
    "--connections": {"type": int, "help": "the most requests at a time"},
    "--full-report": {
        "action": "store_true",
        "help": "add example records and a profile",
    },
    "--output": {
        "help": "a new folder for the result; by default its first rows are shown"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its ``(spark, args)`` handler."""
    parser = argparse.ArgumentParser(prog="lexharvest")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *shared_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in shared_flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    subparser = add_command(
        "ingest", _ingest, "--pages", "--agencies", "--store", "--rules", "--output"
    )
    exclusive_group = subparser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--gate", metavar="RUNS", help="load only those of these runs with news"
    )
    exclusive_group.add_argument("--full-report", **_OPTIONS["--full-report"])
    subparser.add_argument("--verdicts", **_OPTIONS["--verdicts"])

    subparser = add_command(
        "crawl", _crawl, "--agencies", "--store", "--rules", "--output"
    )
    subparser.add_argument("--runs", required=True, help="Parquet crawl runs")
    subparser.add_argument("--connections", **_OPTIONS["--connections"])
    subparser.add_argument(
        "--gate", action="store_true", help="go past three pages only for news"
    )
    subparser.add_argument("--verdicts", **_OPTIONS["--verdicts"])

    subparser = add_command(
        "backfill", _backfill, "--agencies", "--store", "--rules", "--output"
    )
    subparser.add_argument("--connections", **_OPTIONS["--connections"])
    subparser.add_argument(
        "--barren-pages",
        type=int,
        default=whole_listings.MAX_CONSECUTIVE_EMPTY_PAGES,
        help="how many empty or failed pages in a row end a listing",
    )

    subparser = add_command(
        "stream", _stream, "--pages", "--agencies", "--store", "--rules"
    )
    subparser.add_argument(
        "--progress", required=True, help="where the stream saves its progress"
    )
    subparser.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )

    subparser = add_command(
        "load", _load, "--store", "--rules", "--full-report", "--output"
    )
    subparser.add_argument("--records", required=True, help="Parquet scraped records")
    subparser.add_argument("--entity", help="load only this entity's records")
    subparser.add_argument(
        "--quarantine", help="set oversize records aside in this folder"
    )

    subparser = add_command("export", _export, "--store")
    subparser.add_argument(
        "--output", required=True, help="the folder that receives the reports"
    )
    subparser.add_argument(
        "--limit", type=int, help="the most rows per report; 0 means all"
    )
    subparser.add_argument(
        "--reports", nargs="+", choices=export.REPORTS, default=export.REPORTS
    )
    subparser.add_argument(
        "--single-file", action="store_true", help="one file per small report"
    )
    subparser.add_argument(
        "--summary", help="a new folder for the counts by kind; else shown"
    )

    subparser = add_command("restore", _restore, "--store")
    subparser.add_argument(
        "--regulations", required=True, help="the full regulation report"
    )
    subparser.add_argument(
        "--links", help="the full link report, unless there were no links"
    )

    subparser = add_command("migrate", _migrate, "--store")
    subparser.add_argument("--to", **_OPTIONS["--store"])
    subparser.add_argument(
        "--quarantine", required=True, help="the folder for rows that don't fit"
    )

    add_command("repair", _repair, "--store", "--output")

    subparser = add_command("query", _query, "--output")
    query_names = sorted(get_builtin_queries())
    subparser.add_argument(
        "name", choices=query_names, metavar="name", help="%(choices)s"
    )
    subparser.add_argument("--data", required=True, help="a folder of Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so failures exit with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lexharvest").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
