"""DuckDB SQL for the final results of the streaming jobs that do not parse HTML."""

from __future__ import annotations

from lexharvest.queries.inputs_sql import validate_records
from lexharvest.queries.loads_sql import LOAD_WITH_QUARANTINE
from lexharvest.queries.validation_sql import CONFORM_HANDOFF_RECORDS, metrics_by

STREAM_LOAD_RECORDS = f"""
SELECT entity, inserted, inserted AS links_added,
    inserted + (SELECT count(*) FROM regulations r WHERE r.entity = gains.entity) AS stored_rows,
    first_date, last_date
FROM (SELECT entity, count(*) AS inserted, min(created_at) AS first_date,
          max(created_at) AS last_date
      FROM ({LOAD_WITH_QUARANTINE}) GROUP BY entity) gains
"""

STREAM_VALIDATE_HANDOFFS = validate_records(
    f"(SELECT DISTINCT * FROM ({CONFORM_HANDOFF_RECORDS}))"
)

STREAM_VALIDATION_METRICS = metrics_by("received_at::DATE AS received_day, field_name")

STREAM_RUN_PROGRESS = """
WITH planned AS (
    SELECT run_id, entity, unnest(range(least(greatest(coalesce(num_pages, 9), 1), 25))) AS page_num
    FROM crawl_runs
),
good AS (
    SELECT DISTINCT run_id, entity, page_num, true AS is_good
    FROM listing_pages WHERE http_status < 400 AND html IS NOT NULL
)
SELECT run_id, entity, count(*)::INTEGER AS planned_pages, count(is_good)::INTEGER AS good_pages,
    coalesce(string_agg(page_num, ',' ORDER BY page_num) FILTER (is_good IS NULL), '')
        AS missing_pages,
    count(*) = count(is_good) AS is_complete
FROM planned LEFT JOIN good USING (run_id, entity, page_num)
GROUP BY run_id, entity
"""
