"""Parse HTML listing pages into DataFrames of raw cell values."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, posexplode, when
from pyspark.sql.types import ArrayType

from lexharvest.schemas import STRING, build_struct
from lexharvest.session import set_default_arrow_batch_size
from lexharvest.sources import markup
from lexharvest.sources.markup import Field, Layout, RowCutter, Selector, batch_pages

cloudpickle.register_pickle_by_value(markup)

# Selectors for the agencies' listing tables.
_TITLE_CELL = Selector("td", "views-field views-field-title")
_SUMMARY_CELL = Selector("td", "views-field views-field-body")
_DATE_CELL = Selector("td", "views-field views-field-field-fecha--1")
_DATE_SPAN = Selector("span", "date-display-single")
_ANCHOR = Selector("a")

LISTING_TABLE = Layout(
    container=Selector("tbody"),
    row=Selector("tr"),
    fields=(
        Field("raw_title", (_TITLE_CELL, _ANCHOR)),
        Field("href", (_TITLE_CELL, _ANCHOR), attribute="href"),
        Field("raw_summary", (_SUMMARY_CELL,)),
        Field("date_attr", (_DATE_CELL, _DATE_SPAN), attribute="content"),
        Field("date_span", (_DATE_CELL, _DATE_SPAN)),
        Field("date_cell", (_DATE_CELL,)),
    ),
)

FIRST_ERROR_STATUS = 400


def is_successful_page() -> Column:
    """Return whether a ``listing_pages`` row is a successful response with a body. Never null."""
    succeeded = coalesce(col("http_status") < FIRST_ERROR_STATUS, lit(False))
    return succeeded & col("html").isNotNull()


def successful_page_html() -> Column:
    """Return ``html`` for successful responses, else null, so rows on error pages are ignored."""
    return when(col("http_status") < FIRST_ERROR_STATUS, col("html"))


def html_rows(html: Column, layout: Layout = LISTING_TABLE) -> Column:
    """Parse a page's rows into an array of structs of raw strings. Null yields an empty array.

    Only the HTML is sent to Python, in Arrow batches, and only cell values are returned. Pages
    and cells are materialized as Python objects in small chunks, regardless of Arrow batch size.
    """
    field_names = [field.name for field in layout.fields]
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in field_names]))

    @arrow_udf(ArrayType(build_struct(**dict.fromkeys(field_names, STRING))))
    def parse_pages(pages: pa.Array) -> pa.Array:
        decoded_pages = (
            (page.as_py() or b"").decode("utf-8", "replace") for page in pages
        )
        parsed_chunks = (
            list(map(RowCutter(layout).cut, chunk))
            for chunk in batch_pages(decoded_pages)
        )
        return pa.concat_arrays(
            [pa.array(parsed_chunk, arrow_type) for parsed_chunk in parsed_chunks]
        )

    # Cast to binary so that one page with invalid UTF-8 cannot fail the whole Arrow batch.
    return parse_pages(html.cast("binary"))


def explode_rows(pages: DataFrame, rows: Column, instead_of: str) -> DataFrame:
    """Explode an ``html_rows`` array, adding a 1-based ``row_num`` and dropping ``instead_of``."""
    passthrough_cols = [name for name in pages.columns if name != instead_of]
    return pages.select(
        *passthrough_cols, posexplode(rows).alias("_index", "_cells")
    ).select(*passthrough_cols, (col("_index") + 1).alias("row_num"), "_cells.*")


def parse_rows(pages: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``html`` into rows with the page's other columns, ``row_num`` and the layout fields."""
    set_default_arrow_batch_size(pages.sparkSession)
    return explode_rows(pages, html_rows(col("html"), layout), "html")


def parse_listings(pages: DataFrame, layout: Layout = LISTING_TABLE) -> DataFrame:
    """Parse recorded responses like ``parse_rows``, skipping unsuccessful ones."""
    set_default_arrow_batch_size(pages.sparkSession)
    return explode_rows(pages, html_rows(successful_page_html(), layout), "html")
