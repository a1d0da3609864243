"""Decode binary page bodies with mixed and sometimes incorrectly declared encodings."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    is_valid_utf8,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    startswith,
    substring,
    translate,
    when,
)

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"

# HTML requires a page to declare its encoding within this many bytes.
DECLARATION_BYTES = 1024

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_META_CHARSET = r"""(?i)<meta[\s/][^>]*?charset\s*=\s*["']?\s*([\w.:-]+)"""

# Windows-1252 matches ISO-8859-1 except for bytes 0x80 to 0x9F, five of which it leaves undefined.
_WINDOWS_BYTES = {
    chr(byte): bytes([byte]).decode(WINDOWS_1252, "ignore")
    for byte in range(0x80, 0xA0)
}
_REMAPPED_BYTES = {
    byte: character for byte, character in _WINDOWS_BYTES.items() if character
}
_UNDEFINED_BYTES = "".join(
    byte for byte, character in _WINDOWS_BYTES.items() if not character
)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace the binary ``body`` with the decoded ``html`` and the detected ``encoding``.

    Uses the first encoding that decodes the whole body: UTF-8 if there is a byte order mark, the
    ``meta`` tag charset, UTF-8, Windows-1252 and finally ISO-8859-1, which never fails.
    """
    body = col("body")
    as_utf_8 = body.cast("string")
    as_latin_1 = decode(body, LATIN_1)
    is_utf_8 = is_valid_utf8(as_utf_8)
    is_windows_1252 = ~as_latin_1.rlike(f"[{_UNDEFINED_BYTES}]")

    head = decode(substring(body, 1, DECLARATION_BYTES), LATIN_1)
    charset = regexp_extract(regexp_replace(head, _COMMENT, ""), _META_CHARSET, 1)
    declared_charset = col("_declared")
    encoding = (
        when(startswith(body, lit(codecs.BOM_UTF8)) & is_utf_8, UTF_8)
        .when(declared_charset == LATIN_1, LATIN_1)
        .when((declared_charset == WINDOWS_1252) & is_windows_1252, WINDOWS_1252)
        .when(is_utf_8, UTF_8)
        .when(is_windows_1252, WINDOWS_1252)
        .when(body.isNotNull(), LATIN_1)
    )
    html = (
        when(col("encoding") == UTF_8, as_utf_8)
        .when(col("encoding") == LATIN_1, as_latin_1)
        .otherwise(
            translate(
                as_latin_1, "".join(_REMAPPED_BYTES), "".join(_REMAPPED_BYTES.values())
            )
        )
    )
    return (
        pages.withColumn("_declared", lower(charset))
        .withColumn("encoding", encoding)
        .withColumn("html", html)
        .drop("body", "_declared")
    )
