"""Pure-Python reference implementations of row-level transforms, independent of the library."""

from __future__ import annotations

import codecs
import json
import re
from contextlib import suppress
from datetime import datetime

FIELD_TYPES = {
    "created_at": "date",
    "update_at": "date",
    "is_active": "boolean",
    "title": "string",
    "gtype": "string",
    "entity": "string",
    "external_link": "url",
    "rtype_id": "integer",
    "summary": "string",
    "classification_id": "integer",
}
KEY = ("entity", "title", "created_at", "external_link")
QUOTE_CODES = "22 27 60 AB B4 BB 2018 2019 201A 201C 201D 201E 2032 2033 2039 203A"
URL = re.compile(r"https?://[\w.-]+\.[\w.-][\w.~:/?#\[\]@!$&'()*+,;=-]+")


def clean(text: str | None) -> str | None:
    quotes = {int(code, 16): None for code in QUOTE_CODES.split()}
    return text and " ".join(text.translate(quotes).split())


def date_text(cells: dict) -> str | None:
    raw_date = cells["date_span"] if cells["date_attr"] is None else cells["date_attr"]
    if raw_date is None:
        return cells["date_cell"]
    if "T" not in raw_date and raw_date.count("/") == 2:
        return "{2}-{1:0>2}-{0:0>2}".format(*raw_date.split("/"))
    return raw_date.partition("T")[0]


def reject_reason(cells: dict) -> str | None:
    failures = {
        "no_anchor": cells["raw_title"] is None,
        "title_too_long": len(clean(cells["raw_title"]) or "") > 65,
        "no_link": not cells["href"],
        "no_date": not (date_text(cells) or "").strip(),
    }
    return next(filter(failures.get, failures), None)


def extract(cells: dict, origin: str, scraped_at: datetime) -> dict:
    title = clean(cells["raw_title"])
    summary = clean(cells["raw_summary"])
    href = cells["href"]
    return cells | {
        "created_at": date_text(cells),
        "update_at": scraped_at.isoformat(" ", "seconds"),
        "is_active": True,
        "title": title,
        "gtype": "link",
        "external_link": href if href[:4] == "http" else origin + href,
        "rtype_id": 15 if re.search("resoluci[oó]n", title.lower()) else 14,
        "summary": summary and summary.capitalize(),
        "classification_id": 13,
    }


def coerce_value(value, field_type: str | None):
    text = str(value).strip()
    if field_type == "integer":
        is_number = re.fullmatch("[+-]?[0-9]+(_[0-9]+)*", text)
        return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None
    if field_type == "boolean":
        if text.lower() in ("true", "1", "yes", "y"):
            return True
        return False if text.lower() in ("false", "0", "no", "n") else None
    if field_type == "date":
        date_pattern = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
        time_pattern = "([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
        match = re.fullmatch(rf"{date_pattern}(?:\s+{time_pattern})?", text)
        with suppress(ValueError):
            return match and datetime(*map(int, match.groups("0")))
        return None
    if field_type == "url":
        return text if URL.fullmatch(text) else None
    return value


def apply_rule(value, field_type: str | None, regex: str | None = None):
    """Return the coerced value, or None if it fails the type or regex check."""
    converted = coerce_value(value, field_type)
    with suppress(re.error):
        return converted if re.match(regex or "", str(converted)) else None
    return None


def parse_date_lenient(text: str) -> datetime | None:
    return coerce_value(text, "date") or coerce_value([*text.split(), ""][0], "date")


def validate_records(records: list[dict]) -> list[dict]:
    """Return typed records that pass the default rules, with trimmed titles and dedup keys."""
    valid = []
    for record in records:
        typed = record | {
            name: coerce_value(record[name], dtype)
            for name, dtype in FIELD_TYPES.items()
        }
        typed["title"] = apply_rule(record["title"], "string", "^.{1,65}$")
        if all(typed[name] is not None for name in KEY):
            valid.append(
                typed | {"title": typed["title"].strip(), "key": key_of(typed)}
            )
    return valid


def key_of(row: dict) -> tuple:
    title = row["title"] and row["title"].strip()
    return row["entity"], title, row["created_at"], row["external_link"] or ""


def decode(body: bytes) -> tuple[str, str]:
    """Return ``(encoding, text)`` for the first candidate encoding that decodes ``body``."""
    pattern = rb"(?i)<meta[^>]*charset=['\"]?(utf-8|iso-8859-1|windows-1252)\b"
    meta_encodings = [
        name.decode().lower() for name in re.findall(pattern, body[:1024])
    ]
    bom_encodings = ["utf-8"] * body.startswith(codecs.BOM_UTF8)
    for encoding in [*bom_encodings, *meta_encodings[:1], "utf-8", "windows-1252"]:
        with suppress(UnicodeDecodeError):
            return encoding, body.decode(encoding)
    return "iso-8859-1", body.decode("iso-8859-1")


def parse_payload(payload: str | None) -> list[dict]:
    """Parse a JSON payload into records with string values. Return [] if it is malformed."""
    try:
        objects = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=str
        )
    except ValueError:
        return []
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        return []
    value_map = {True: "true", False: "false", "NaN": None}
    rows = [{name: obj.get(name) for name in FIELD_TYPES} for obj in objects]
    return [
        {name: value_map.get(value, value) for name, value in row.items()}
        for row in rows
    ]
