"""Clean, filter and classify raw listing cells to produce ten-field records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    length,
    lit,
    size,
    transform,
    when,
)

from lexharvest.functions.dates import format_timestamp, lenient_timestamp, year_first
from lexharvest.functions.links import to_absolute_url
from lexharvest.functions.text import (
    classify_by_keyword,
    clean_text,
    sentence_case,
    strip,
)
from lexharvest.primitives.relational import filter_without_pushdown
from lexharvest.schemas import CELLS, RECORD_FIELDS
from lexharvest.session import set_default_arrow_batch_size
from lexharvest.sources.encodings import decode_pages
from lexharvest.sources.listings import (
    LISTING_TABLE,
    successful_page_html,
    html_rows,
    parse_listings,
    parse_rows,
)
from lexharvest.sources.markup import Layout

PAGE_ORDER = ("page_id", "row_num")

# Document type codes and the title keywords that map to them, in order of precedence.
RESOLUTION_TYPE_ID = 15
DECREE_TYPE_ID = 14
TYPE_KEYWORDS = {
    "resolución": RESOLUTION_TYPE_ID,
    "resolucion": RESOLUTION_TYPE_ID,
    "decreto": DECREE_TYPE_ID,
}


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for parsing, filtering and classifying listing rows.

    Attributes:
        layout: the site's markup, with a field for each column of ``schemas.CELLS``.
        max_title_length: rows with a longer cleaned title are dropped, not truncated.
        type_keywords: lower-case keywords, in order of precedence, mapped to their ``rtype_id``.
    """

    layout: Layout = LISTING_TABLE
    max_title_length: int = 65
    type_keywords: Mapping[str, int] = field(default_factory=TYPE_KEYWORDS.copy)
    default_rtype_id: int = DECREE_TYPE_ID
    classification_id: int = 13
    gtype: str = "link"


DEFAULT_EXTRACTION = ExtractionSettings()


def date_source(attr: Column, span: Column, cell: Column) -> Column:
    """Return the source of a row's date: ``attr``, ``span``, ``cell`` or ``none``."""
    return (
        when(attr.isNotNull(), "attr")
        .when(span.isNotNull(), "span")
        .when(cell.isNotNull(), "cell")
        .otherwise("none")
    )


def extract_date_text(attr: Column, span: Column, cell: Column) -> Column:
    """Return the date span's attribute or text in year-first form, falling back to the raw cell."""
    return coalesce(year_first(coalesce(attr, span)), cell)


def reject_reason(
    title: Column, href: Column, date_text: Column, max_title_length: int
) -> Column:
    """Return the reject reason for a row's cleaned title, link and date text, or null if accepted."""
    return (
        when(title.isNull(), "no_anchor")
        .when(length(title) > max_title_length, "title_too_long")
        .when(coalesce(href, lit("")) == "", "no_link")
        .when(coalesce(strip(date_text), lit("")) == "", "no_date")
    )


def validate_cells(
    cells: DataFrame, settings: ExtractionSettings = DEFAULT_EXTRACTION
) -> DataFrame:
    """Add the cleaned ``title``, the date text ``created_at`` and any ``reject_reason``."""
    date_text = extract_date_text(col("date_attr"), col("date_span"), col("date_cell"))
    reason = reject_reason(
        col("title"), col("href"), col("created_at"), settings.max_title_length
    )
    cleaned = cells.withColumns(
        {"title": clean_text("raw_title"), "created_at": date_text}
    )
    return cleaned.withColumn("reject_reason", reason)


def build_record_fields(
    validated_cells: DataFrame,
    agencies: DataFrame,
    timestamp_column: str,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Replace the cell columns of validated rows with the ten record fields, keeping other columns.

    ``update_at`` comes from ``timestamp_column``, not the current time, so re-runs are deterministic.
    """
    other_columns = [
        name
        for name in validated_cells.columns
        if name not in (*CELLS.names, *RECORD_FIELDS)
    ]
    fields = {
        "update_at": format_timestamp(col(timestamp_column)),
        "is_active": lit(True),
        "gtype": lit(settings.gtype),
        "external_link": to_absolute_url(col("href"), col("origin")),
        "rtype_id": classify_by_keyword(
            "title", settings.type_keywords, settings.default_rtype_id
        ),
        "summary": sentence_case("summary"),
        "classification_id": lit(settings.classification_id),
    }
    return (
        validated_cells.join(agencies.select("entity", "origin"), "entity", "left")
        .withColumn("summary", clean_text("raw_summary"))
        .withColumns(fields)
        .select(*other_columns, *RECORD_FIELDS)
    )


def cells_to_records(
    cells: DataFrame,
    agencies: DataFrame,
    timestamp_column: str = "scraped_at",
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Build one record per accepted row. Dates remain unvalidated text and duplicates are kept."""
    accepted = filter_without_pushdown(
        validate_cells(cells, settings), col("reject_reason").isNull()
    )
    return build_record_fields(
        accepted.drop("reject_reason"), agencies, timestamp_column, settings
    )


def extract_records(
    pages: DataFrame,
    agencies: DataFrame,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Extract records from ``listing_pages``, each with its page's columns and its ``row_num``."""
    cells = parse_listings(pages, settings.layout)
    return cells_to_records(cells, agencies, "fetched_at", settings)


def extract_from_files(
    files: DataFrame,
    agencies: DataFrame,
    settings: ExtractionSettings = DEFAULT_EXTRACTION,
) -> DataFrame:
    """Extract records from archived ``page_files``, each with the ``encoding`` of its file."""
    cells = parse_rows(decode_pages(files), settings.layout)
    return cells_to_records(cells, agencies, "saved_at", settings)


def get_rejected_rows(
    pages: DataFrame, settings: ExtractionSettings = DEFAULT_EXTRACTION
) -> DataFrame:
    """Return the listing rows that ``extract_records`` skips, each with its ``reject_reason``."""
    validated_cells = validate_cells(parse_listings(pages, settings.layout), settings)
    return filter_without_pushdown(validated_cells, col("reject_reason").isNotNull())


def summarize_pages(
    pages: DataFrame, settings: ExtractionSettings = DEFAULT_EXTRACTION
) -> DataFrame:
    """Replace each page's ``html`` with ``rows_found``, ``records_kept`` and ``newest_seen``.

    ``newest_seen`` is the latest date among accepted rows, parsed leniently. A page's rows stay in
    an array column, so this needs no shuffle and also works on streaming DataFrames.
    """

    def get_date_if_accepted(row: Column) -> Column:
        date_text = extract_date_text(row.date_attr, row.date_span, row.date_cell)
        reason = reject_reason(
            clean_text(row.raw_title), row.href, date_text, settings.max_title_length
        )
        return when(reason.isNull(), date_text)

    set_default_arrow_batch_size(pages.sparkSession)
    other_columns = [name for name in pages.columns if name != "html"]
    return (
        pages.select(
            *other_columns,
            html_rows(successful_page_html(), settings.layout).alias("_rows"),
        )
        .withColumn("_dates", array_compact(transform("_rows", get_date_if_accepted)))
        .select(
            *other_columns,
            size("_rows").cast("bigint").alias("rows_found"),
            size("_dates").cast("bigint").alias("records_kept"),
            array_max(transform("_dates", lenient_timestamp)).alias("newest_seen"),
        )
    )
