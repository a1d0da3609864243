"""DuckDB SQL for the checks that detect silent data loss."""

from __future__ import annotations

from lexharvest.queries.extraction_sql import RESPONSES, clean_text
from lexharvest.queries.inputs_sql import BATCH, KEY, STORED, strip_whitespace
from lexharvest.queries.upkeep_sql import CITATION
from lexharvest.queries.validation_sql import CONFORM_HANDOFF_RECORDS

SITE_HEALTH = f"""
SELECT r.entity, count(*) AS requests, count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome = 'no_response') AS unanswered,
    count(DISTINCT r.run_id) FILTER (outcome <> 'ok') AS incomplete_runs,
    max(fetched_at) FILTER (outcome = 'ok') AS last_success
FROM ({RESPONSES}) JOIN crawl_runs r USING (run_id)
LEFT JOIN listing_pages USING (page_id)
GROUP BY r.entity
"""

UNREADABLE_HANDOFFS = rf"""
SELECT DISTINCT payload_id, sent_at,
    CASE WHEN coalesce(body, '') = '' THEN 'blank' WHEN body[1] <> '[' THEN 'not_an_array'
         WHEN body[-1] <> ']' THEN 'cut_off' ELSE 'malformed' END AS reason
FROM (SELECT *, {strip_whitespace("payload")} AS body FROM handoff_payloads)
WHERE payload_id NOT IN (SELECT payload_id FROM ({CONFORM_HANDOFF_RECORDS}))
    AND NOT regexp_full_match(coalesce(payload, ''), '\s*\[\s*\]\s*')
"""

JAMMED_GATES = """
SELECT entity, max(created_at) AS mark,
    max(created_at) FILTER (update_at IS NULL OR created_at <= update_at) AS sound_mark,
    count(*) FILTER (created_at > update_at) AS impossible_rows,
    first(id ORDER BY created_at DESC, id) AS culprit_id
FROM regulations WHERE entity IS NOT NULL AND created_at IS NOT NULL
GROUP BY entity HAVING mark IS DISTINCT FROM sound_mark
"""


def _normalize_name(name: str) -> str:
    return f"translate(lower({clean_text(name)}), 'áéíóúü', 'aeiouu')"


MISSPELT_ENTITIES = f"""
WITH unknown AS (
    SELECT DISTINCT {KEY},
        (SELECT CASE WHEN count(*) = 1 THEN min(a.entity) END FROM agencies a
         WHERE {_normalize_name("a.entity")} = {_normalize_name("b.entity")}) AS agency
    FROM ({BATCH}) b WHERE entity NOT IN (SELECT entity FROM agencies)
)
SELECT u.entity, agency, count(*) AS documents, count(s.entity) AS stored_under_agency
FROM unknown u LEFT JOIN (SELECT DISTINCT {KEY} FROM ({STORED})) s
    ON s.entity = agency AND s.title = u.title AND s.created_at = u.created_at
    AND s.external_link = u.external_link
GROUP BY ALL
"""

_SERIAL_NUMBER_PATTERN = r"^[^ ]+ (?:no\. )?([0-9]+) de ([0-9]{4})(?:[^0-9]|$)"

NUMBERING_GAPS = f"""
WITH serials AS (
    SELECT DISTINCT entity, regexp_extract(name, '{_SERIAL_NUMBER_PATTERN}', 2)::INTEGER AS "year",
        try_cast(regexp_extract(name, '{_SERIAL_NUMBER_PATTERN}', 1) AS BIGINT) AS serial
    FROM (SELECT entity, lower({clean_text("title")}) AS name FROM regulations)
    WHERE entity IS NOT NULL AND regexp_matches(name, '{_SERIAL_NUMBER_PATTERN}')
)
SELECT entity, "year",
    lag(serial) OVER (PARTITION BY entity, "year" ORDER BY serial) + 1 AS first_missing,
    serial - 1 AS last_missing
FROM serials QUALIFY first_missing <= last_missing
"""

DANGLING_CITATIONS = f"""
SELECT entity, cited_title, count(*) AS citing_rows, min(id) AS first_citing_id,
    min(created_at) AS first_cited_at
FROM (SELECT *, regexp_extract(lower(summary), '{CITATION}', 1) AS cited_title FROM regulations) c
WHERE entity IS NOT NULL AND cited_title <> '' AND NOT EXISTS (
    FROM regulations r WHERE r.entity = c.entity AND lower({strip_whitespace("r.title")}) = cited_title
)
GROUP BY entity, cited_title
"""
