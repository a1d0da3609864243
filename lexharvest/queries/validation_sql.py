"""DuckDB SQL for the validation queries that use a fixed rule set."""

from __future__ import annotations

from lexharvest.queries.inputs_sql import (
    FIELDS,
    IS_COMPLETE,
    KEY,
    SPACE,
    STORED,
    as_date,
    as_title,
    as_url,
    coerce_records,
    normalize_keys,
    same_key,
    strip_whitespace,
    validate_records,
)

_FIELD_NAMES = FIELDS.split(", ")

CONFORM_HANDOFF_RECORDS = f"""
WITH readable AS (
    SELECT payload_id, json_extract(message, '$[*]') AS objects
    FROM (SELECT payload_id, try_cast(payload AS JSON) AS message FROM handoff_payloads)
    WHERE json_type(message) = 'ARRAY' AND list_distinct(json_type(message, '$[*]')) = ['OBJECT']
)
SELECT payload_id, record_num::INTEGER AS record_num,
    {", ".join(f"nullif(object ->> '$.{name}', 'NaN') AS {name}" for name in _FIELD_NAMES)}
FROM (SELECT payload_id, unnest(objects) AS object, generate_subscripts(objects, 1) AS record_num
      FROM readable)
"""

COERCE_FIELDS = f"SELECT record_id, {FIELDS} FROM ({coerce_records('scraped_records')})"

VALIDATE_RECORDS = (
    f"SELECT record_id, {FIELDS} FROM ({validate_records('scraped_records')})"
)

_FIELD_STATES = ", ".join(
    f"{{field_name: '{name}', raw_value: raw.{name}, is_null: {name} IS NULL}}"
    for name in _FIELD_NAMES
)
_FIELD_VALUES = f"""
SELECT record_id, batch_id, received_at, NOT ({IS_COMPLETE}) AS row_dropped,
    unnest([{_FIELD_STATES}], recursive := true)
FROM ({coerce_records("(SELECT *, r AS raw FROM scraped_records r)")})
"""


def metrics_by(group_columns: str) -> str:
    return f"""
SELECT {group_columns}, count(*) FILTER (is_null AND raw_value IS NOT NULL) AS invalid_count,
    count(*) AS total_input_rows,
    count(*) FILTER (NOT row_dropped) AS total_valid_rows,
    count(*) FILTER (row_dropped) AS total_dropped_rows
FROM ({_FIELD_VALUES}) GROUP BY ALL
"""


VALIDATION_METRICS = metrics_by("field_name")

QUARANTINE_INVALID_RECORDS = f"""
SELECT DISTINCT record_id, field_name, batch_id,
    CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'invalid' END AS problem, raw_value, row_dropped
FROM ({_FIELD_VALUES})
WHERE is_null AND (raw_value IS NOT NULL
                   OR field_name IN ('title', 'external_link', 'created_at', 'entity'))
"""

REVALIDATE_STORE = f"""
SELECT id, entity,
    concat_ws(',',
        CASE WHEN external_link IS NOT NULL AND {as_url("external_link")} IS NULL
             THEN 'external_link' END,
        CASE WHEN title IS NOT NULL AND {as_title("title")} IS NULL THEN 'title' END
    ) AS invalid_fields,
    concat_ws(',',
        CASE WHEN created_at IS NULL THEN 'created_at' END,
        CASE WHEN entity IS NULL THEN 'entity' END,
        CASE WHEN external_link IS NULL THEN 'external_link' END,
        CASE WHEN title IS NULL THEN 'title' END
    ) AS missing_fields
FROM regulations
WHERE invalid_fields <> '' OR missing_fields <> ''
"""

RECOVER_ENCODED_LINKS = f"""
SELECT DISTINCT record_id, {KEY},
    EXISTS (SELECT 1 FROM ({STORED}) s WHERE {same_key("s", "r")}) AS already_stored
FROM ({normalize_keys(f"({validate_records('scraped_records', '%')})")}) r
WHERE record_id NOT IN (SELECT record_id FROM ({VALIDATE_RECORDS}))
"""

_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(Z|[+-]\d\d:\d\d)?$"

LENIENT_TIMESTAMPS = f"""
SELECT record_id, {as_date("whole")} AS strict_ts,
    coalesce(strict_ts, {as_date("first_word")}) AS lenient_ts, {as_date("clock")} AS wall_clock
FROM (SELECT record_id, {strip_whitespace("created_at")} AS whole,
          regexp_split_to_array(whole, '{SPACE}')[1] AS first_word,
          replace(regexp_extract(whole, '{_ISO_TIMESTAMP_PATTERN}', 1), 'T', ' ') AS clock
      FROM scraped_records)
"""
