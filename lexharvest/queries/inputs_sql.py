"""Shared DuckDB SQL fragments for type coercion, natural keys and load outcomes."""

from __future__ import annotations

SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]"
FIELDS = (
    "created_at, update_at, is_active, title, gtype, entity, external_link, rtype_id, summary, "
    "classification_id"
)
KEY = "entity, title, created_at, external_link"
OVERSIZE = """coalesce(length(entity) > 255 OR length(gtype) > 50
    OR rtype_id NOT BETWEEN -2147483648 AND 2147483647
    OR classification_id NOT BETWEEN -2147483648 AND 2147483647, false)"""
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in KEY.split(", "))


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def format_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def same_key(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in KEY.split(", ")
    )


def as_date(text: str) -> str:
    time_pattern = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
    pattern = f"[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}({SPACE}+{time_pattern})?"
    trimmed = strip_whitespace(text)
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN try_strptime(regexp_replace({trimmed}, '{SPACE}+', ' '),
                          ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""


def as_integer(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({strip_whitespace(text)}, '[+-]?[0-9]+(_[0-9]+)*')
        THEN try_cast(replace({strip_whitespace(text)}, '_', '') AS BIGINT) END"""


def as_boolean(text: str) -> str:
    return f"""CASE WHEN lower({strip_whitespace(text)}) IN ('true', '1', 'yes', 'y') THEN true
        WHEN lower({strip_whitespace(text)}) IN ('false', '0', 'no', 'n') THEN false END"""


def as_url(text: str, extra_chars: str = "") -> str:
    host_chars = r"[\pL\pN_.-]"
    pattern = rf"https?://{host_chars}+\.{host_chars}[\pL\pN_{extra_chars}.~:/?#\[\]@!$&''()*+,;=-]+"
    return f"CASE WHEN regexp_full_match({strip_whitespace(text)}, '{pattern}') THEN {strip_whitespace(text)} END"


def as_title(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[^\n]{{1,65}}\n?') THEN {text} END"


def coerce_records(records: str, extra_url_chars: str = "") -> str:
    """Build a query that casts the relation ``records`` to the types in the default rules."""
    return f"""
SELECT * REPLACE (
    {as_date("created_at")} AS created_at,
    {as_date("update_at")} AS update_at,
    {as_boolean("is_active::VARCHAR")} AS is_active,
    {as_title("title")} AS title,
    {as_url("external_link", extra_url_chars)} AS external_link,
    {as_integer("rtype_id::VARCHAR")} AS rtype_id,
    {as_integer("classification_id::VARCHAR")} AS classification_id)
FROM {records}"""


def validate_records(records: str, extra_url_chars: str = "") -> str:
    return f"SELECT * FROM ({coerce_records(records, extra_url_chars)}) WHERE {IS_COMPLETE}"


def normalize_keys(records: str) -> str:
    """Build a query that normalizes the natural key columns of the relation ``records``."""
    link_expr = "coalesce(external_link, '') AS external_link"
    return f"SELECT * REPLACE ({strip_whitespace('title')} AS title, {link_expr}) FROM {records}"


def label_outcomes(batch: str, order_by: str, regulations: str = "regulations") -> str:
    """Build a query that adds ``stored_id`` and ``outcome`` to a key-normalized ``batch`` query."""
    return f"""
SELECT b.* EXCLUDE (nth), stored_id,
    CASE WHEN stored_id IS NOT NULL THEN 'stored_duplicate'
         WHEN nth = 1 THEN 'new' ELSE 'batch_duplicate' END AS outcome
FROM (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) AS nth FROM ({batch})) b
LEFT JOIN (SELECT {KEY}, min(id) AS stored_id FROM ({normalize_keys(regulations)}) GROUP BY ALL) s
    ON {same_key("b", "s")}"""


def insertable(outcomes: str) -> str:
    return f"""SELECT * FROM ({outcomes}) WHERE outcome = 'new'
        QUALIFY NOT bool_or({OVERSIZE}) OVER (PARTITION BY entity)"""


STORED = normalize_keys("regulations")
BATCH = normalize_keys(f"({validate_records('scraped_records')})")
OUTCOMES = label_outcomes(BATCH, "record_id")
LAST_ID = "(SELECT coalesce(max(id), 0) FROM regulations)"
LAST_LINK_ID = "(SELECT coalesce(max(id), 0) FROM regulations_component)"
