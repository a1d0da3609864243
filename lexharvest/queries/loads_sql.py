"""DuckDB SQL for the rows that each load inserts into the store."""

from __future__ import annotations

from lexharvest.queries.extraction_sql import CELLS_TO_RECORDS
from lexharvest.queries.inputs_sql import (
    BATCH,
    LAST_ID,
    LAST_LINK_ID,
    OUTCOMES,
    OVERSIZE,
    STORED,
    insertable,
    normalize_keys,
    label_outcomes,
    same_key,
    validate_records,
)
from lexharvest.queries.validation_sql import CONFORM_HANDOFF_RECORDS


def _select_inserted_rows(
    outcomes: str,
    order_by: str,
    last_id: str = LAST_ID,
    last_link_id: str = LAST_LINK_ID,
) -> str:
    return f"""
SELECT *, {last_link_id} + row_number() OVER (ORDER BY id DESC) AS link_id, 7 AS components_id
FROM (SELECT {last_id} + row_number() OVER (ORDER BY {order_by}) AS id,
          created_at, update_at, is_active, title, gtype, entity, external_link,
          rtype_id::INTEGER AS rtype_id, summary, classification_id::INTEGER AS classification_id
      FROM ({insertable(outcomes)}))
"""


def _prepare_batch(records: str) -> str:
    valid_records = validate_records(f"({records})")
    return normalize_keys(f"({valid_records})")


IDEMPOTENT_LOAD = _select_inserted_rows(OUTCOMES, "record_id")

_NO_ROWS = "(SELECT * FROM regulations LIMIT 0)"
FIRST_LOAD = _select_inserted_rows(
    label_outcomes(_prepare_batch(CELLS_TO_RECORDS), "row_id", _NO_ROWS),
    "row_id",
    "0",
    "0",
)

_LARGEST_ENTITY = """SELECT entity FROM scraped_records WHERE entity IS NOT NULL
    GROUP BY entity ORDER BY count(*) DESC, entity LIMIT 1"""
LOAD_ONE_ENTITY = _select_inserted_rows(
    f"SELECT * FROM ({OUTCOMES}) WHERE entity = ({_LARGEST_ENTITY})", "record_id"
)

LOAD_WITH_QUARANTINE = _select_inserted_rows(
    label_outcomes(f"SELECT * FROM ({BATCH}) WHERE NOT {OVERSIZE}", "record_id"),
    "record_id",
)

_MESSAGE_ORDER = "payload_id, record_num"
LOAD_FROM_HANDOFFS = _select_inserted_rows(
    label_outcomes(_prepare_batch(CONFORM_HANDOFF_RECORDS), _MESSAGE_ORDER),
    _MESSAGE_ORDER,
)

RESUME_INTERRUPTED_LOAD = f"""
WITH parents AS (
    SELECT id, entity, title, true AS new_parent FROM ({IDEMPOTENT_LOAD})
    UNION ALL
    SELECT id, entity, title, false FROM regulations
    WHERE id IN (SELECT id FROM ({STORED}) s SEMI JOIN ({BATCH}) b ON {same_key("s", "b")})
)
SELECT {LAST_LINK_ID} + row_number() OVER (ORDER BY p.id DESC) AS link_id, p.id AS regulations_id,
    7 AS components_id, entity, title, new_parent
FROM parents p ANTI JOIN regulations_component l ON l.regulations_id = p.id
"""

MIGRATE_STORE_TO_DATABASE = """
WITH parents AS (
    SELECT *, coalesce(length(title) > 255 OR length(entity) > 255 OR length(gtype) > 50, false)
        AS too_long
    FROM regulations
)
SELECT 'regulations' AS table_name, id, if(too_long, 'too_long', 'copied') AS outcome,
    entity, title, created_at, summary, NULL::BIGINT AS regulations_id, NULL::INT AS components_id
FROM parents
UNION ALL
SELECT 'regulations_component', id,
    if(regulations_id IS NULL OR regulations_id IN (SELECT id FROM parents WHERE NOT too_long),
       'copied', 'orphan_link'),
    NULL, NULL, NULL, NULL, regulations_id, components_id
FROM regulations_component
"""

RESTORE_FROM_EXPORTS = """
SELECT r.id, date_trunc('second', created_at) AS created_at,
    date_trunc('second', update_at) AS update_at, is_active, nullif(title, '') AS title,
    nullif(gtype, '') AS gtype, nullif(entity, '') AS entity,
    nullif(external_link, '[Sin enlace]') AS external_link, rtype_id,
    nullif(summary, '[Sin resumen]') AS summary, classification_id, l.id AS link_id, components_id
FROM regulations r LEFT JOIN regulations_component l ON l.regulations_id = r.id
"""
