"""Detect silent data loss, which causes no ingestion errors and so appears in no run metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    translate,
    when,
)

from lexharvest.functions.text import clean_text, lower, strip
from lexharvest.operators.documents import NATURAL_KEY, normalize_key, get_stored_keys
from lexharvest.operators.lineage import CITATION_PATTERN
from lexharvest.primitives.ordering import with_preceding_aggregates
from lexharvest.primitives.relational import filter_without_pushdown
from lexharvest.workspace import checkpoint

# Matches lowercased titles that start like "decreto 3012 de 2019" or "decreto no. 3012 de 2019".
NUMBERED_TITLE_PATTERN = r"\A[^ ]+ (?:no\. )?([0-9]+) de ([0-9]{4})(?![0-9])"

# Spanish vowels with and without diacritics.
_MARKED, _UNMARKED = "áéíóúü", "aeiouu"


def summarize_site_health(fetch_log: DataFrame) -> DataFrame:
    """Summarize the request outcomes in ``fetch_pages`` per entity, with the last success time."""
    outcome = col("outcome")
    return fetch_log.groupBy("entity").agg(
        count("*").alias("requests"),
        count_if(outcome == "http_error").alias("http_errors"),
        count_if(outcome == "no_response").alias("unanswered"),
        count_distinct(when(outcome != "ok", col("run_id"))).alias("incomplete_runs"),
        F.max(when(outcome == "ok", col("fetched_at"))).alias("last_success"),
    )


def find_future_dated_watermarks(regulations: DataFrame) -> DataFrame:
    """Return the entities whose watermark comes from a row dated later than it was scraped.

    A single mistyped year can block incremental loads until that year. ``sound_mark`` is the
    watermark excluding such rows, and ``culprit_id`` is the lowest id at the current watermark.
    """
    created_at = col("created_at")
    is_future_dated = coalesce(created_at > col("update_at"), lit(False))
    return (
        regulations.dropna(subset=["entity", "created_at"])
        .groupBy("entity")
        .agg(
            F.max(created_at).alias("mark"),
            F.max(when(~is_future_dated, created_at)).alias("sound_mark"),
            count_if(is_future_dated).alias("impossible_rows"),
            max_by("id", struct(created_at, bitwise_not("id"))).alias("culprit_id"),
        )
        .filter(~col("mark").eqNullSafe(col("sound_mark")))
    )


def _normalize_name(column_name: str) -> Column:
    return translate(lower(clean_text(column_name)), _MARKED, _UNMARKED).alias("folded")


def find_unknown_entities(
    valid_records: DataFrame, agencies: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Count the ``documents`` of each entity in the valid records that is not a known agency.

    A load treats an unknown spelling as a new agency. ``agency`` is the known agency that differs
    only in case, accents, quotes or whitespace, if there is exactly one. ``stored_under_agency``
    counts the documents already stored under that agency, which the load would duplicate.
    """
    unmatched = normalize_key(valid_records.select(*NATURAL_KEY)).join(
        agencies, "entity", "left_anti"
    )
    documents = checkpoint(unmatched.distinct())
    agency_lookup = agencies.groupBy(_normalize_name("entity")).agg(
        when(count("*") == 1, F.min("entity")).alias("agency")
    )
    corrected = documents.select("*", _normalize_name("entity")).join(
        agency_lookup, "folded", "left"
    )
    join_keys = ["agency", *NATURAL_KEY[1:]]
    stored_keys = get_stored_keys(regulations).withColumnRenamed("entity", "agency")
    return (
        corrected.join(stored_keys.groupBy(join_keys).count(), join_keys, "left")
        .groupBy("entity", "agency")
        .agg(count("*").alias("documents"), count("count").alias("stored_under_agency"))
    )


def find_numbering_gaps(regulations: DataFrame) -> DataFrame:
    """Return the ranges of serial numbers missing from stored titles, per entity and year.

    Agencies number their documents sequentially within a year, so a gap indicates documents that
    were never crawled or were dropped during extraction or validation.
    """
    title = lower(clean_text("title"))
    serials = regulations.filter(col("entity").isNotNull()).select(
        "entity",
        regexp_extract(title, NUMBERED_TITLE_PATTERN, 2).try_cast("int").alias("year"),
        regexp_extract(title, NUMBERED_TITLE_PATTERN, 1)
        .try_cast("bigint")
        .alias("serial"),
    )
    distinct_serials = filter_without_pushdown(
        serials, col("serial").isNotNull()
    ).distinct()
    gaps = with_preceding_aggregates(
        distinct_serials, ["entity", "year"], ["serial"], previous=(F.max, "serial")
    ).select(
        "entity",
        "year",
        (col("previous") + 1).alias("first_missing"),
        (col("serial") - 1).alias("last_missing"),
    )
    return gaps.filter(col("first_missing") <= col("last_missing"))


def find_dangling_citations(regulations: DataFrame) -> DataFrame:
    """Return each ``cited_title`` amended in an entity's summaries but absent from its titles.

    The cited document is either missing from the store or stored under another title. The result
    includes the number of citing rows, their lowest id and their earliest date, which is the upper
    bound for a backfill. Titles and citations are matched in a single group-by with map-side
    partial aggregation, so the store is scanned once and frequent titles cause no skew.
    """
    titles = array(
        lower(strip("title")), regexp_extract(lower("summary"), CITATION_PATTERN, 1)
    )
    mentions = regulations.filter(col("entity").isNotNull()).select(
        "id", "entity", "created_at", posexplode(titles).alias("place", "cited_title")
    )
    return (
        mentions.filter(col("cited_title") != "")
        .groupBy("entity", "cited_title")
        .agg(
            bool_or(col("place") == 0).alias("is_stored"),
            count("*").alias("citing_rows"),
            F.min("id").alias("first_citing_id"),
            F.min("created_at").alias("first_cited_at"),
        )
        .filter(~col("is_stored"))
        .drop("is_stored")
    )
