"""Export the store as CSV reports."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lexharvest.operators import reports
from lexharvest.schemas import LONG, empty_table, build_struct
from lexharvest.sinks.csv import read_csv, read_csv_numbered, write_csv
from lexharvest.sinks.store import Store
from lexharvest.workspace import new_scratch_path, observed, save_table

log = logging.getLogger(__name__)

REGULATIONS = "regulations"
COMPONENTS = "components"
REPORTS = (REGULATIONS, COMPONENTS)


@dataclass(frozen=True)
class ExportResult:
    """The result of exporting a report. ``path`` is None if the report had no rows to write.

    Attributes:
        summary: for the regulations report, a persisted table of row counts per ``gtype``, each
            with the export's total row count, distinct entity count and date range.
    """

    report: DataFrame
    path: str | None
    rows: int
    summary: DataFrame | None = None

    def read(self, numbered: bool = False) -> DataFrame:
        """Read the exported rows back, adding ``row_num`` in file order if ``numbered`` is set."""
        spark = self.report.sparkSession
        schema = self.report.schema
        if self.path is None:
            return empty_table(
                spark, build_struct(schema, row_num=LONG) if numbered else schema
            )
        return (read_csv_numbered if numbered else read_csv)(spark, self.path, schema)


def _output_path(folder: str, name: str | None, report_type: str) -> str:
    return posixpath.join(
        folder, name or f"{report_type}_export_{datetime.now():%Y%m%d_%H%M%S}"
    )


def export_regulations(
    store: Store,
    folder: str,
    name: str | None = None,
    limit: int | None = None,
    single_file: bool = False,
) -> ExportResult:
    """Export and summarize the latest ``limit`` regulations, or all if ``limit`` is 0 or None.

    The report is written to ``folder/name``. ``name`` defaults to a timestamped name.
    """
    export_df = reports.select_regulations_for_export(store.regulations.read(), limit)
    report_df = reports.build_regulations_report(
        export_df, store.links.read(), at_most=limit
    )
    metrics_path = new_scratch_path(export_df.sparkSession, "export-summary")
    is_total = col("is_total")
    metrics_df, totals = observed(
        partial(save_table, path=metrics_path),
        reports.compute_export_metrics(export_df),
        **{
            metric: F.max(when(is_total, col(metric))).cast("string")
            for metric in reports.EXPORT_METRICS
        },
    )
    summary_df = reports.summarize_export_metrics(metrics_df)
    row_count = int(totals["total_rows"] or 0)
    if row_count == 0:
        log.info("no regulations to export")
        return ExportResult(report_df, None, 0, summary_df)
    path = _output_path(folder, name, REGULATIONS)
    write_csv(report_df, path, single_file)
    log.info(
        "exported %s regulations of %s entities, dated %s to %s, to %s; counts by kind are in %s",
        *map(totals.get, reports.EXPORT_METRICS),
        path,
        metrics_path,
    )
    return ExportResult(report_df, path, row_count, summary_df)


def export_components(
    store: Store,
    folder: str,
    name: str | None = None,
    limit: int | None = None,
    single_file: bool = False,
) -> ExportResult:
    """Export the latest links with their regulation. Arguments match ``export_regulations``."""
    regulations = store.regulations.read()
    links = store.links.read()
    report_df = reports.components_report(regulations, links, limit)
    # Checking for one link with a parent takes two scans, whereas counting them requires a join.
    if (
        report_df if limit else reports.get_latest_links(regulations, links, 1)
    ).isEmpty():
        log.info("no links to export")
        return ExportResult(report_df, None, 0)
    path = _output_path(folder, name, COMPONENTS)
    write_report = partial(write_csv, path=path, single_file=single_file)
    _, write_metrics = observed(write_report, report_df, links=count("*"))
    log.info("exported %d links to %s", write_metrics["links"], path)
    return ExportResult(report_df, path, write_metrics["links"])


def export(
    store: Store,
    folder: str,
    limit: int | None = None,
    which: Collection[str] = REPORTS,
    single_file: bool = False,
) -> dict[str, ExportResult]:
    """Export the selected reports to ``folder``, applying the same ``limit`` to each.

    The components report is supplementary. If it fails after the regulations export succeeded,
    the error is logged and the report is omitted from the result. Any other failure is raised.
    """
    if unknown_reports := set(which) - set(REPORTS):
        raise ValueError(f"unknown reports: {sorted(unknown_reports)}")
    results = {}
    if REGULATIONS in which:
        results[REGULATIONS] = export_regulations(
            store, folder, None, limit, single_file
        )
    if COMPONENTS in which:
        try:
            results[COMPONENTS] = export_components(
                store, folder, None, limit, single_file
            )
        except (PySparkException, Py4JJavaError):
            if not results:
                raise
            log.exception("the link report failed; the regulation report stands")
    return results
