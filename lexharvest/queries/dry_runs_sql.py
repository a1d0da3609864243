"""DuckDB SQL for the dry runs that preview loading the scraped batch."""

from __future__ import annotations

from lexharvest.queries.inputs_sql import (
    BATCH,
    FIELDS,
    KEY,
    OUTCOMES,
    OVERSIZE,
    format_timestamp,
    insertable,
)

LOAD_OUTCOMES = f"SELECT record_id, {KEY}, outcome, stored_id FROM ({OUTCOMES})"

LOAD_PREVIEW = f"""
SELECT entity, outcome,
    row_number() OVER (PARTITION BY entity, outcome ORDER BY record_id)::INTEGER AS place,
    record_id,
    concat_ws('|', title, {format_timestamp("created_at")}, external_link) AS display_key,
    left(title, CASE WHEN outcome = 'new' THEN 60 ELSE 50 END) || '...' AS short_title,
    left(external_link, 50) || '...' AS short_link,
    coalesce(left(summary, 80) || '...', '[Sin resumen]') AS short_summary
FROM ({OUTCOMES})
QUALIFY place <= CASE outcome WHEN 'new' THEN 10 WHEN 'stored_duplicate' THEN 3 ELSE 0 END
"""

LOAD_STATS = f"""
WITH counted AS (
    SELECT entity, count(*) AS processed,
        count(*) FILTER (outcome = 'stored_duplicate') AS stored_duplicates,
        count(*) FILTER (outcome = 'batch_duplicate') AS batch_duplicates,
        count(*) FILTER (outcome = 'new') AS new_records,
        bool_or(outcome = 'new' AND {OVERSIZE}) AS refused
    FROM ({OUTCOMES}) GROUP BY entity
)
SELECT entity, processed,
    (SELECT count(*) FROM regulations r WHERE r.entity = counted.entity) AS existing,
    stored_duplicates, batch_duplicates, new_records,
    CASE WHEN refused THEN 0 ELSE new_records END AS inserted,
    CASE WHEN new_records = 0 THEN 'nothing_new' WHEN refused THEN 'refused'
         ELSE 'loaded' END AS status
FROM counted
"""

INSERTED_PROFILE = f"""
WITH inserted AS ({insertable(OUTCOMES)}),
facets AS (
    SELECT entity, 'gtype' AS facet, gtype AS facet_value FROM inserted WHERE gtype IS NOT NULL
    UNION ALL
    SELECT entity, 'created_at', {format_timestamp("created_at")} FROM inserted
)
SELECT entity, facet,
    row_number() OVER (PARTITION BY entity, facet ORDER BY count(*) DESC, facet_value)::INTEGER
        AS place,
    facet_value, count(*) AS row_count
FROM facets GROUP BY entity, facet, facet_value
QUALIFY facet = 'gtype' OR place <= 5
"""

DEDUP_KEEP_FIRST = f"""
SELECT record_id, {FIELDS}, count(*) OVER (PARTITION BY {KEY}) AS copies
FROM ({BATCH})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY record_id) = 1
"""

COLUMN_LIMIT_VIOLATIONS = f"""
WITH batch AS ({BATCH})
SELECT record_id, 'entity' AS column_name, entity, length(entity) AS measured
FROM batch WHERE length(entity) > 255
UNION
SELECT record_id, 'gtype', entity, length(gtype) FROM batch WHERE length(gtype) > 50
UNION
SELECT record_id, 'rtype_id', entity, rtype_id
FROM batch WHERE rtype_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT record_id, 'classification_id', entity, classification_id
FROM batch WHERE classification_id NOT BETWEEN -2147483648 AND 2147483647
"""
