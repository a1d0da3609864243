"""Cleaning and classifying scraped text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    concat,
    concat_ws,
    contains,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substr,
    substring,
    translate,
    trim,
    when,
)

# Unicode whitespace, including no-break spaces, plus the separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a Java regex character class.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Quotation marks, apostrophes and look-alikes removed during cleaning, in code point order.
QUOTES = "\"'`«´»‘’‚“”„′″‹›"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def regex_escape(characters: Iterable[str]) -> str:
    """Escape characters for use as Java regex literals, inside or outside a character class."""
    return "".join(c if c.isalnum() else rf"\x{{{ord(c):x}}}" for c in characters)


_PASSTHROUGH_CHARS = regex_escape(
    c for c in map(chr, range(0x21, 0x100)) if c not in WHITESPACE_CHARS + QUOTES
)


def clean_text(text: Column | str) -> Column:
    """Remove quotes, collapse consecutive whitespace into one space and trim both ends.

    Most values only need trimming, and checking for that fast path is much cheaper than rewriting.
    """
    is_clean = rlike(text, lit(rf"\A(?>[ {_PASSTHROUGH_CHARS}]*)\z")) & ~contains(
        text, lit("  ")
    )
    translated = translate(text, WHITESPACE_CHARS + QUOTES, " " * len(WHITESPACE_CHARS))
    return when(is_clean, trim(text)).otherwise(
        trim(regexp_replace(translated, "  +", " "))
    )


def lower(text: Column | str) -> Column:
    """Lowercase text using Unicode rules; Spark's default ``lower`` depends on the JVM locale."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def sentence_case(text: Column | str) -> Column:
    """Title-case the first character and lowercase the rest."""
    first_char = substring(text, 1, 1)
    # Lowercase the whole string because the form of a Greek sigma depends on the preceding letter.
    rest = substr(lower(text), F.length(lower(first_char)) + 1)
    return concat(initcap(collate(first_char, "UNICODE")).cast("string"), rest)


def words(text: Column | str) -> Column:
    """Tokenize the full text into lowercase sequences of letters."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def abbreviate(text: Column | str, length: Column | int) -> Column:
    """Truncate text to ``length`` characters and append an ellipsis, for display."""
    return concat(substring(text, 1, length), lit("..."))


def find_first_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return the first of the lowercase ``keywords``, in list order, that occurs in ``text``."""
    lowercased = lower(text)
    matches = [when(lowercased.contains(keyword), keyword) for keyword in keywords]
    return coalesce(*matches, lit(None).cast("string"))


def classify_by_keyword(
    text: Column | str, codes: Mapping[str, int], default: int
) -> Column:
    """Return the code of the first keyword in ``codes`` that occurs in ``text``, or ``default``."""
    lowercased = lower(text)
    matches = [
        when(lowercased.contains(keyword), code) for keyword, code in codes.items()
    ]
    return coalesce(*matches, lit(default))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, sorted by code point."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )
