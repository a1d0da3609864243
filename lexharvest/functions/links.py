"""URL construction and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, nullif, regexp_extract, when

from lexharvest.functions.text import WHITESPACE_PATTERN, regex_escape

# Punctuation allowed in a valid URL. Percent-encoding is not allowed by default.
URL_PUNCTUATION = "-._~:/?#[]@!$&'()*+,;="


def build_page_url(listing_url: Column, page_num: Column) -> Column:
    """Build the URL of a listing page from its zero-based page number."""
    paginated_url = concat(listing_url, lit("&page="), page_num.cast("string"))
    return when(page_num == 0, listing_url).otherwise(paginated_url)


def to_absolute_url(href: Column, origin: Column) -> Column:
    """Prepend the site's origin, if known, to a non-empty link that doesn't start with ``http``."""
    is_relative = (href != "") & ~href.startswith("http")
    return when(is_relative, concat_ws("", origin, href)).otherwise(href)


def valid_url(text: Column | str, punctuation: str = URL_PUNCTUATION) -> Column:
    """Return the stripped text if it is an HTTP(S) URL with a dotted host, otherwise null.

    A lookahead validates the host and a single atomic group validates the characters, so matching
    is linear in the URL length regardless of how many dots it contains.
    """
    host_char = r"[\p{L}\p{N}_.\-]"
    url_char = rf"[\p{{L}}\p{{N}}_.\-{regex_escape(punctuation)}]"
    url_pattern = rf"https?://(?={host_char}+\.{host_char}{url_char})(?>{url_char}+)"
    return nullif(
        regexp_extract(
            text, rf"\A{WHITESPACE_PATTERN}*+({url_pattern}){WHITESPACE_PATTERN}*+\z", 1
        ),
        lit(""),
    )
