"""URL allowlist and blocklist filtering for any number of rules, using only built-in functions.

Each rule compiles to a regular expression plus the literal tokens that a matching URL must
contain. Rules are indexed by whichever of their tokens is rarest in the input URLs. Joining on
tokens gives each URL a few candidate rules, and only those regexes are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
)

from lexharvest.llm.frames import row_hash, save, unpack_row, pack_row
from lexharvest.primitives.relational import lookup, prefilter

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN_PATTERN = r"[a-z0-9]+"
# An alphanumeric run next to a wildcard may be only part of a URL token, so it is excluded.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Rules without a whole token are indexed under this token, which is added to every URL.
_WILDCARD_TOKEN = ""


def create_rules_df(
    spark: SparkSession, rules: Sequence[Sequence[str]], *column_names: str
) -> DataFrame:
    """Build a DataFrame from a short, non-empty rule list. Reading it needs no Python worker."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(inline(rows).alias(*column_names))


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile ``(verdict, host, path)`` rules for ``filter_urls``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path is treated as empty, and rules without a host or a verdict are ignored.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit("(?![^/])"),
        _escape_regex(path),
    )
    glob_pattern = concat(host, lit("/"), path, lit("*"))
    return _compile_rules(rules, concat(host, path), regex, glob_pattern, is_site=True)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile Adblock-style ``(verdict, pattern)`` rules for ``filter_urls``.

    A pattern may match anywhere after the URL scheme, ignoring ASCII case. ``*`` matches any text
    and ``^`` matches a separator or the end of the URL. A leading ``||`` anchors the pattern to the
    start of a host label, and a trailing ``|`` to the end of the URL. Rules with nulls are ignored.
    """
    pattern = _ascii_lower(col("pattern"))
    has_domain_anchor = pattern.startswith("||")
    has_end_anchor = regexp_replace(pattern, r"\A\|\|", "").endswith("|")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    # Make each segment between wildcards an atomic group to avoid backtracking on long URLs.
    segments = replace(_escape_regex(body), lit(r"\*"), lit(")(?>.*?"))
    regex = concat(
        lit(r"(?si)\A(?>"),
        when(has_domain_anchor, r"(?:[^/?#]*?\.)??").otherwise(".*?"),
        replace(segments, lit(r"\^"), lit(r"(?:[^a-z0-9_.%-]|\z)")),
        when(has_end_anchor, r"\z)").otherwise(")"),
    )
    glob_pattern = concat(
        when(has_domain_anchor, "").otherwise("*"),
        body,
        when(has_end_anchor, "").otherwise("*"),
    )
    return _compile_rules(rules, col("pattern"), regex, glob_pattern, is_site=False)


def index_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each compiled rule by its ``token`` that occurs in the fewest ``urls``."""
    rule_tokens = rules.withColumn("token", explode("tokens")).drop("tokens")
    url_tokens = prefilter(
        _tokenize_urls(urls), rule_tokens, ["token"], rule_tokens.count()
    )
    with_counts = lookup(rule_tokens, url_tokens.groupBy("token").count(), ["token"])
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return with_counts.groupBy("rule", "verdict", "is_site", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise the
    longest matching pattern applies and is reported in ``pattern``. If nothing matches, the verdict
    is ``default``. Ties in length go to block rules, then to the rule whose name sorts last.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, so it includes any port,
    and is ASCII-lowercased. The path continues up to ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. URLs are never truncated for matching. All rows, including duplicates,
    and all other columns are preserved, except that the added columns overwrite any with the same
    name. Empty input returns an empty DataFrame.

    Args:
        rules: Output of ``compile_site_rules``, ``compile_pattern_rules`` or a union of both.
            May be empty.
    """
    rule_index = save(index_rules(pages, rules))
    host, path, suffix = _split(col("url"))
    is_site = col("is_site")
    match_target = concat(host, path, when(is_site, "").otherwise(suffix))
    precedence = struct(
        is_site, length("rule"), col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        lookup(
            _tokenize_urls(pages.select("url").distinct()),
            rule_index,
            ["token"],
            "inner",
            ["url"],
        )
        .filter(regexp_like(match_target, col("regex")))
        .groupBy("url")
        .agg(F.max(precedence).alias("won"))
    )
    packed_pages = pages.select(pack_row(), "url", row_hash().alias("which"))
    return unpack_row(
        lookup(packed_pages, best_matches, ["url"], spread_by=["which"]),
        host=host,
        path=path,
        rule=when(col("won.is_site"), col("won.rule")),
        verdict=coalesce("won.verdict", lit(default)),
        pattern=when(~col("won.is_site"), col("won.rule")),
    )


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, glob_pattern: Column, is_site: bool
) -> DataFrame:
    """Build compiled rules, extracting their required tokens from ``glob_pattern``.

    ``glob_pattern`` is the rule's text with a ``*`` wherever the URL may contain arbitrary text.
    """
    tokens = regexp_extract_all(
        _ascii_lower(glob_pattern), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    return rules.select(
        name.alias("rule"),
        "verdict",
        lit(is_site).alias("is_site"),
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_WILDCARD_TOKEN)))
        .alias("tokens"),
    ).dropna()


def _tokenize_urls(urls: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(
        _ascii_lower(coalesce("url", lit(""))), lit(_TOKEN_PATTERN), 0
    )
    distinct_tokens = array_union(tokens, array(lit(_WILDCARD_TOKEN)))
    return urls.select("url", explode(distinct_tokens).alias("token"))


def _split(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into its lowercased host, path and suffix (query string and fragment)."""
    host, path, suffix = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    return _ascii_lower(host), path, suffix


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
