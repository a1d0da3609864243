"""DuckDB SQL for the extraction queries that do not require an HTML parser."""

from __future__ import annotations

from lexharvest.queries.inputs_sql import SPACE, format_timestamp, strip_whitespace


def clean_text(text: str) -> str:
    unquoted = f"""regexp_replace({text}, '["''`«´»‘’‚“”„′″‹›]', '', 'g')"""
    return f"trim(regexp_replace({unquoted}, '{SPACE}+', ' ', 'g'), ' ')"


def _zero_pad(part: str) -> str:
    return f"CASE WHEN length({part}) < 2 THEN lpad({part}, 2, '0') ELSE {part} END"


PAGE_URLS = """
SELECT run_id, entity, n::INTEGER AS page_num,
    CASE WHEN n = 0 THEN listing_url ELSE listing_url || '&page=' || n END AS url
FROM (SELECT *, unnest(range(greatest(coalesce(num_pages, 9), 1))) AS n
      FROM crawl_runs JOIN agencies USING (entity))
"""

RESPONSES = f"""
SELECT run_id, r.page_num, url, page_id, http_status,
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
    CASE WHEN http_status < 400 THEN html END AS html
FROM ({PAGE_URLS}) r LEFT JOIN listing_pages USING (run_id, entity, url)
QUALIFY row_number() OVER (PARTITION BY run_id, r.page_num ORDER BY page_id) = 1
"""

FETCH_LISTING_PAGES = f"SELECT * FROM ({RESPONSES}) WHERE page_num < 25"

_CELLS = f"""
SELECT row_id, entity, scraped_at, href,
    {clean_text("raw_title")} AS title,
    upper(plain[1]) || lower(plain[2:]) AS summary,
    CASE WHEN date_attr IS NOT NULL THEN 'attr' WHEN date_span IS NOT NULL THEN 'span'
         WHEN date_cell IS NOT NULL THEN 'cell' ELSE 'none' END AS date_source,
    CASE WHEN chosen IS NULL THEN date_cell
         WHEN contains(chosen, 'T') THEN split_part(chosen, 'T', 1)
         WHEN len(parts) = 3
             THEN concat_ws('-', parts[3], {_zero_pad("parts[2]")}, {_zero_pad("parts[1]")})
         ELSE chosen END AS date_text
FROM (SELECT *, {clean_text("raw_summary")} AS plain, coalesce(date_attr, date_span) AS chosen,
          string_split(chosen, '/') AS parts
      FROM listing_cells)
"""

CLEAN_CELL_TEXT = f"SELECT row_id, title, summary FROM ({_CELLS})"

NORMALIZE_LISTING_DATES = f"SELECT row_id, date_source, date_text FROM ({_CELLS})"

CELLS_TO_RECORDS = f"""
SELECT row_id, date_text AS created_at, {format_timestamp("scraped_at")} AS update_at, true AS is_active,
    title, 'link' AS gtype, entity,
    CASE WHEN starts_with(href, 'http') THEN href ELSE concat(origin, href) END AS external_link,
    CASE WHEN regexp_matches(lower(title), 'resoluci[oó]n') THEN 15 ELSE 14 END AS rtype_id,
    summary, 13 AS classification_id
FROM ({_CELLS}) LEFT JOIN agencies USING (entity)
WHERE length(title) <= 65 AND href <> '' AND {strip_whitespace("date_text")} <> ''
"""
