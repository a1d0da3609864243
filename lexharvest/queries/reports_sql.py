"""DuckDB SQL for the reporting queries and the contents of the CSV exports."""

from __future__ import annotations

from lexharvest.queries.inputs_sql import KEY, STORED, format_timestamp

_NEWEST_FIRST = "created_at DESC NULLS FIRST, id"

EXPORT_REGULATIONS = f"""
SELECT r.id, nullif(title, '') AS title, nullif(entity, '') AS entity, nullif(gtype, '') AS gtype,
    {format_timestamp("created_at")} AS created_at, {format_timestamp("update_at")} AS update_at,
    CASE WHEN is_active THEN 'True' WHEN NOT is_active THEN 'False' END AS is_active,
    nullif(coalesce(external_link, '[Sin enlace]'), '') AS external_link, rtype_id,
    nullif(coalesce(summary, '[Sin resumen]'), '') AS summary, classification_id,
    count(components_id) AS component_count,
    string_agg(components_id, ', ' ORDER BY components_id) AS component_ids
FROM regulations r LEFT JOIN regulations_component l ON l.regulations_id = r.id
GROUP BY ALL
"""

EXPORT_COMPONENTS = f"""
SELECT l.id AS component_id, regulations_id, components_id, nullif(title, '') AS regulation_title,
    nullif(entity, '') AS entity, {format_timestamp("created_at")} AS regulation_date
FROM regulations_component l JOIN regulations r ON l.regulations_id = r.id
"""

_RANKED_REGULATIONS = f"""
SELECT *, row_number() OVER (ORDER BY {_NEWEST_FIRST})::INTEGER AS place FROM regulations
"""

EXPORT_BOTH_LIMITED = f"""
SELECT 'regulations' AS report, place AS row_num, id, e.title, e.entity, component_ids AS components
FROM ({EXPORT_REGULATIONS}) e JOIN ({_RANKED_REGULATIONS}) USING (id) WHERE place <= 100
UNION ALL
SELECT 'components', row_number() OVER (ORDER BY component_id DESC)::INTEGER AS row_num,
    component_id, regulation_title, entity, components_id::VARCHAR
FROM ({EXPORT_COMPONENTS}) QUALIFY row_num <= 100
"""

EXPORT_SUMMARY = f"""
WITH exported AS (
    SELECT 0 AS row_limit, * FROM ({_RANKED_REGULATIONS})
    UNION ALL
    SELECT 100, * FROM ({_RANKED_REGULATIONS}) WHERE place <= 100
)
SELECT *
FROM (SELECT row_limit, gtype, count(*) AS gtype_rows
      FROM exported WHERE gtype IS NOT NULL GROUP BY ALL)
JOIN (SELECT row_limit, count(*) AS total_rows, count(DISTINCT entity) AS distinct_entities,
          min(created_at) AS first_date, max(created_at) AS last_date
      FROM exported GROUP BY ALL) USING (row_limit)
"""

STORE_OVERVIEW = """
SELECT entity, count(*) AS regulation_count,
    row_number() OVER (ORDER BY count(*) DESC, entity NULLS LAST)::INTEGER AS place,
    (SELECT count(*) FROM regulations) AS total_regulations,
    (SELECT count(*) FROM regulations_component) AS total_components
FROM regulations GROUP BY entity
"""

LATEST_REGULATIONS = f"""
SELECT place, id, title, entity, gtype, created_at FROM ({_RANKED_REGULATIONS}) WHERE place <= 10
"""

LATEST_COMPONENTS = """
SELECT row_number() OVER (ORDER BY l.id DESC)::INTEGER AS place, l.id, title, entity, components_id
FROM regulations_component l JOIN regulations r ON l.regulations_id = r.id
QUALIFY place <= 10
"""

LAST_IDS_PER_ENTITY = """
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY id DESC)::INTEGER AS place,
    id, title, created_at
FROM regulations WHERE entity IS NOT NULL QUALIFY place <= 10
"""

HIGH_WATER_MARKS = """
SELECT entity, mark, count(*) FILTER (created_at = mark) AS rows_at_mark
FROM (SELECT *, max(created_at) OVER (PARTITION BY entity) AS mark FROM regulations)
WHERE entity IS NOT NULL GROUP BY ALL
"""

MONTHLY_PUBLICATIONS = f"""
SELECT *, sum(documents) OVER (PARTITION BY entity ORDER BY month_start NULLS FIRST)::BIGINT
    AS cumulative_documents
FROM (SELECT entity, date_trunc('month', created_at)::DATE AS month_start, count(*) AS documents,
          count(*) FILTER (rtype_id = 15) AS resolutions,
          count(*) FILTER (rtype_id = 14) AS decrees,
          count(*) FILTER (coalesce(rtype_id, 0) NOT IN (14, 15)) AS other_types
      FROM regulations WHERE id IN (SELECT min(id) FROM ({STORED}) GROUP BY {KEY})
      GROUP BY ALL)
"""
