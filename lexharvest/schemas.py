"""Explicit schemas for every table, so that no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``fields`` as nullable columns."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


# A regulation after validation. Codes stay 64-bit until they are checked against the store.
RECORD = build_struct(
    created_at=TIMESTAMP,
    update_at=TIMESTAMP,
    is_active=BOOLEAN,
    title=STRING,
    gtype=STRING,
    entity=STRING,
    external_link=STRING,
    rtype_id=LONG,
    summary=STRING,
    classification_id=LONG,
)
RECORD_FIELDS = tuple(RECORD.names)
TEXT_RECORD = build_struct(**dict.fromkeys(RECORD_FIELDS, STRING))

REGULATIONS = build_struct(
    id=LONG,
    **{
        field.name: INT if field.dataType == LONG else field.dataType
        for field in RECORD
    },
)
LINKS = build_struct(id=LONG, regulations_id=LONG, components_id=INT)

# Loads link every new regulation to this component. Editors add the other components (subjects).
DEFAULT_COMPONENT = 7

# Maximum lengths, in code points, of the store's length-limited string columns.
TEXT_LIMITS = {"title": 255, "gtype": 50, "entity": 255}

AGENCIES = build_struct(entity=STRING, origin=STRING, listing_url=STRING)
VALIDATION_RULES = build_struct(
    rule_set=STRING,
    field_name=STRING,
    field_type=STRING,
    is_required=BOOLEAN,
    regex=STRING,
)
CRAWL_RUNS = build_struct(
    run_id=LONG,
    entity=STRING,
    started_at=TIMESTAMP,
    num_pages=INT,
    force_scrape=BOOLEAN,
)
LISTING_PAGES = build_struct(
    page_id=LONG,
    run_id=LONG,
    entity=STRING,
    page_num=INT,
    url=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    html=STRING,
)
PAGE_FILES = build_struct(
    file_id=LONG, entity=STRING, saved_at=TIMESTAMP, body=BinaryType()
)
CELLS = build_struct(
    raw_title=STRING,
    href=STRING,
    raw_summary=STRING,
    date_attr=STRING,
    date_span=STRING,
    date_cell=STRING,
)
LISTING_CELLS = build_struct(
    build_struct(row_id=LONG, entity=STRING, scraped_at=TIMESTAMP), CELLS
)
SCRAPED_RECORDS = build_struct(
    build_struct(record_id=LONG, batch_id=LONG, received_at=TIMESTAMP), TEXT_RECORD
)
HANDOFF_PAYLOADS = build_struct(payload_id=LONG, sent_at=TIMESTAMP, payload=STRING)
WEB_PAGES = build_struct(page_id=LONG, url=STRING, html=STRING)

TABLES = {
    "agencies": AGENCIES,
    "validation_rules": VALIDATION_RULES,
    "crawl_runs": CRAWL_RUNS,
    "listing_pages": LISTING_PAGES,
    "page_files": PAGE_FILES,
    "listing_cells": LISTING_CELLS,
    "scraped_records": SCRAPED_RECORDS,
    "handoff_payloads": HANDOFF_PAYLOADS,
    "regulations": REGULATIONS,
    "regulations_component": LINKS,
    "pages": WEB_PAGES,
}


def conform_to_schema(
    df: DataFrame, schema: StructType, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, then the columns of ``schema`` by name, cast to its types.

    Columns missing from ``df`` are filled with null, and NaN is replaced with null before casting.
    Other columns are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            return field.name
        value = lit(None) if source_type is None else col(field.name)
        if isinstance(source_type, FloatType | DoubleType):
            value = nanvl(value, lit(None))
        return value.cast(field.dataType).alias(field.name)

    return df.select(*passthrough_columns, *map(conform_column, schema))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)
