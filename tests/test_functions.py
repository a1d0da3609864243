"""Edge-case tests for column functions, and fuzz tests against Python reference implementations.

The fuzzed strings are synthetic, and most are intentionally malformed.
"""

from __future__ import annotations

import re
import sys
from contextlib import suppress
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, regexp_replace

from lexharvest.functions import dates, links, text, values
from lexharvest.functions.patterns import is_java_safe, matches_at_start
from lexharvest.operators.extraction import TYPE_KEYWORDS
from tests.support import by_hand


def apply_column_function(spark, function, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(inputs), pa.string())}))
    return dict(df.select("value", function(col("value"))).collect())


def assert_function_outputs(spark, function, expected: dict) -> None:
    assert apply_column_function(spark, function, expected) == expected


def generate_mutations(*originals: str, alphabet: str, count: int = 3000) -> set[str]:
    """Generate variants of the inputs with up to three characters inserted, replaced or deleted."""
    rng, mutations = Random(1), set()
    for _ in range(count):
        chars = list(rng.choice(originals))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(2)
            )
        mutations.add("".join(chars))
    return mutations


def test_whitespace_chars_and_pattern_match_unicode_whitespace(spark):
    expected = "".join(c for c in map(chr, range(sys.maxunicode)) if c.isspace())
    all_chars = "".join(map(chr, range(0xD800)))
    assert text.WHITESPACE_CHARS == expected
    assert_function_outputs(
        spark,
        lambda c: regexp_replace(c, f"[^{text.WHITESPACE_PATTERN}]", ""),
        {all_chars: expected},
    )


def test_clean_text(spark):
    expected = {
        "“Decreto”  1430 de «2022»": "Decreto 1430 de 2022",
        'a " b': "a b",
        '""': "",
        " a\u00a0b ": "a b",
        "‟\u200b": "‟\u200b",
        None: None,
    }
    assert_function_outputs(spark, text.clean_text, expected)


def test_text_functions_match_python(spark):
    alphabet = text.WHITESPACE_CHARS + text.QUOTES + "  IİiıßǆΣΑÑ¿😀\u0301\x00"
    inputs = generate_mutations("", "POR LA CUAL", "ΑΣ", "i", alphabet=alphabet)
    assert_function_outputs(
        spark, text.clean_text, {value: by_hand.clean(value) for value in inputs}
    )
    assert_function_outputs(
        spark, text.strip, {value: value.strip() for value in inputs}
    )
    assert_function_outputs(
        spark, text.sentence_case, {value: value.capitalize() for value in inputs}
    )


def test_rule_order_determines_classification(spark):
    expected = {
        "RESOLUCIÓN 1": 15,
        "Decreto y resolucion": 15,
        "Decreto 2": 14,
        "Otro": 0,
        None: 0,
    }
    assert_function_outputs(
        spark, lambda title: text.classify_by_keyword(title, TYPE_KEYWORDS, 0), expected
    )
    assert_function_outputs(
        spark, lambda title: text.classify_by_keyword(title, {}, 3), {"Decreto": 3}
    )
    assert_function_outputs(
        spark,
        lambda title: text.find_first_keyword(title, ["b", "a"]),
        {"AB": "b", "c": None},
    )


def test_abbreviate_always_appends_ellipsis(spark):
    assert_function_outputs(
        spark,
        lambda c: text.abbreviate(c, 2),
        {"😀😀😀": "😀😀...", "a": "a...", None: None},
    )


def test_year_first(spark):
    expected = {
        "2022-07-29T23:30:00-05:00": "2022-07-29",
        "31/2/2022": "2022-02-31",
        "2022/07/29": "29-07-2022",
        "07/2022": "07/2022",
        "29 OCT 2022": "29 OC",
        "//": "-00-00",
        None: None,
    }
    assert_function_outputs(spark, dates.year_first, expected)


def test_date_parsers_match_python(spark):
    originals = [
        "2024-02-29",
        "1582-10-10 1:2:3",
        "2022-09-11 00:30:59",
        "0001-1-1",
        "9999-12-31",
    ]
    inputs = generate_mutations(*originals, alphabet="0123456-:T+Z. \t\u00a0\n٣")
    assert_function_outputs(
        spark,
        dates.strict_timestamp,
        {value: by_hand.coerce_value(value, "date") for value in inputs},
    )
    assert_function_outputs(
        spark,
        dates.lenient_timestamp,
        {value: by_hand.parse_date_lenient(value) for value in inputs},
    )


def test_wall_clock_discards_utc_offset(spark):
    expected = datetime(2022, 7, 29, 23, 30)
    valid = [
        "2022-07-29T23:30:00-05:00",
        " 2022-07-29 23:30:00Z",
        "2022-07-29 23:30:00+99:99",
    ]
    invalid = [
        "2022-07-29",
        "2022-7-29 23:30:00",
        "2022-02-30T00:00:00",
        "2022-07-29T24:00:00",
    ]
    assert_function_outputs(
        spark, dates.wall_clock, dict.fromkeys(valid, expected) | dict.fromkeys(invalid)
    )


def test_format_timestamp_preserves_time_in_dst_gap(spark):
    expected = {"2022-09-11 00:30:00.999999": "2022-09-11 00:30:00", None: None}
    assert_function_outputs(
        spark, lambda c: dates.format_timestamp(c.cast("timestamp_ntz")), expected
    )


@pytest.mark.parametrize(
    ("kind", "function", "originals", "alphabet"),
    [
        (
            "integer",
            values.strict_integer,
            ["14", "1_000", str(2**63 - 1)],
            "0189+-_.e \u2003٣",
        ),
        (
            "boolean",
            values.strict_boolean,
            ["TRUE", "false", "yes", "No", "1", "n"],
            "tfy0 \x1c",
        ),
        (
            "url",
            links.valid_url,
            ["https://example.org/a", "http://a.bc"],
            ".:/%é²😀\u0301_- \n|",
        ),
    ],
)
def test_conversions_match_python(spark, kind, function, originals, alphabet):
    inputs = generate_mutations(*originals, alphabet=alphabet)
    assert_function_outputs(
        spark, function, {value: by_hand.coerce_value(value, kind) for value in inputs}
    )


def test_url_validation_avoids_backtracking_on_many_dots(spark):
    long_url = "https://" + "a." * 200_000
    assert_function_outputs(
        spark, links.valid_url, {long_url: long_url, long_url + "%": None}
    )


def test_to_absolute_url_prepends_origin_without_resolving(spark):
    expected = {
        "/a": "https://o/a",
        "a": "https://oa",
        "httpdocs": "httpdocs",
        "": "",
        None: None,
    }
    assert_function_outputs(
        spark, lambda href: links.to_absolute_url(href, lit("https://o")), expected
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "Dec",
        "^.{1,3}$",
        "a|b$",
        r"\w+\Z",
        r"(?i)dec\S",
        r"(?P<x>[ab])(?P=x)1",
        "a{,2}b",
        "a{b",
        "[][&&a]+$",
        r"[^]\d]",
        "(?#note)a",
        "(?x) a b  # note",
        r"(?s).\b.",
        r"[\s\v]",
        r"[^\W\d_]+[^\s]\W",
    ],
)
@pytest.mark.filterwarnings("ignore:Possible set intersection")
def test_patterns_follow_python_regex_semantics(spark, pattern):
    alphabet = "ab[]&ñ²\u0301 \n\r\x0b\x1c"
    inputs = generate_mutations(
        "Decreto", "aa1", "aab", "a{b", "ab", alphabet=alphabet, count=400
    )
    expected = {value: bool(re.match(pattern, value)) for value in inputs}
    assert_function_outputs(
        spark, lambda value: matches_at_start(value, pattern), expected
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_java_safe_patterns_follow_python_regex_semantics(spark):
    rng, patterns = Random(2), set()
    tokens = [
        *"ab1ñ.-^$|()[]*+?{},& #\\",
        "(?:",
        "[a-c]",
        "[^a]",
        "{1,2}",
        "{2}",
        r"\.",
        r"\-",
    ]
    while len(patterns) < 300:
        pattern = "".join(rng.choices(tokens, k=rng.randint(2, 6)))
        with suppress(re.error):
            if re.compile(pattern) and is_java_safe(pattern):
                patterns.add(pattern)
    inputs = generate_mutations(
        "", "a", "ab", "a.1", "-ñ", alphabet="ab1ñ.-,& #😀\n\r\x85", count=500
    )
    expected = {value: [bool(re.match(p, value)) for p in patterns] for value in inputs}
    assert_function_outputs(
        spark,
        lambda value: array(*(matches_at_start(value, p) for p in patterns)),
        expected,
    )


def test_malformed_pattern_matches_nothing_and_is_logged(spark, caplog):
    assert_function_outputs(
        spark, lambda value: matches_at_start(value, "a)(b"), {"ab": False}
    )
    assert "malformed" in caplog.text
