"""Test URL filtering against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrameWriter

from lexharvest.llm import queries, queries_sql
from lexharvest.llm.url_filters import (
    filter_urls,
    index_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    get_physical_plan,
    table,
    with_clashing_columns,
)
from tests.support.tables import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    settings,
    collect_sorted_tuples,
    write_tables,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "https://com",
    "https://com/",
    "https://telecom/",
    "HTTPS://WWW.Example.COM/en/",
    "https://www.example.com/EN/",
    "https://awww.example.com/en/",
    "https://example.com/en",
    "https://example.com?/en/",
    "https://example.com:8080/en/",
    "https://user@a.example.com/en/#://net/es/",
    "x?to=http://a.net/es/",
    "https://ÉİK.net/fr/\n",
    "https://a\n.net/es/",
    "https://a.org/example.com/en/",
    "https://ads.example.org/login",
    "https://example.org/" + "cart/" * 20_000 + "setup.EXE",
]


def compile_rules(spark, site_rules=(), pattern_rules=()):
    return compile_site_rules(
        table(spark, "verdict string, host string, path string", site_rules)
    ).union(
        compile_pattern_rules(
            table(spark, "verdict string, pattern string", pattern_rules)
        )
    )


def pattern_matches(pattern: str, address: str) -> bool:
    prefix = r"([^/?#]*\.)?" if pattern.startswith("||") else ".*"
    body = pattern.removeprefix("||")
    wildcard_regexes = {"*": ".*", "^": r"([^a-z0-9_.%-]|\Z)"}
    regex = "".join(
        wildcard_regexes.get(char, re.escape(char)) for char in body.removesuffix("|")
    )
    suffix = "" if body.endswith("|") else ".*"
    return bool(
        re.fullmatch(prefix + regex + suffix, address, re.DOTALL | re.IGNORECASE)
    )


def reference_verdict(url: str, site_rules, pattern_rules) -> dict:
    host, path, query_and_fragment = re.search("://([^/?#]*)([^?#]*)(.*)", url).groups()
    host = host.lower()
    matching_rules = [
        (True, len(site + prefix), verdict == "block", site + prefix, verdict)
        for verdict, site, prefix in site_rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ] + [
        (False, len(pattern), verdict == "block", pattern, verdict)
        for verdict, pattern in pattern_rules
        if pattern_matches(pattern, host + path + query_and_fragment)
    ]
    is_site, _, _, name, verdict = max(
        matching_rules, default=(False, 0, False, None, "allow")
    )
    rule_fields = {
        "rule": name if is_site else None,
        "pattern": None if is_site else name,
    }
    return {"url": url, "host": host, "path": path, "verdict": verdict} | rule_fields


def test_indexed_filtering_matches_brute_force_reference(spark):
    rng = Random(1)

    def random_string(*parts: str, max_parts: int, separator: str = "") -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    def random_host() -> str:
        return random_string("a", "ab", "b-a", "c1", max_parts=3, separator=".")

    def random_verdict() -> str:
        return rng.choice(["allow", "block"])

    url_parts = ("a", "b", "ab", "c1", "/", ".", "-", "+(")
    urls = [
        f"http://{random_host().title()}/{random_string(*url_parts, 'A', '?', '#', max_parts=7)}"
        for _ in range(900)
    ]
    site_rules = [
        (random_verdict(), random_host(), "/" + random_string(*url_parts, max_parts=2))
        for _ in range(40)
    ]
    site_rules += [("block", "ab.c1", "")]
    pattern_rules = [
        (
            random_verdict(),
            random_string("", "||", max_parts=1)
            + body
            + random_string("", "", "|", max_parts=1),
        )
        for _ in range(200)
        if len(body := random_string(*url_parts, "*", "^", "?", max_parts=6)) > 4
    ]
    expected = [reference_verdict(url, site_rules, pattern_rules) for url in urls]
    assert all(
        len({row[name] for row in expected}) > 10 for name in ("rule", "pattern")
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result_df = filter_urls(
            table(spark, "url string", zip(urls)),
            compile_rules(spark, site_rules, pattern_rules),
        )
        assert_same_rows(result_df, expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    urls = [
        "http://shop.example/news/1",
        "http://shop.example/2",
        "http://blog.example/3",
    ]
    pattern_rules = [("block", "||shop.example/news/*s"), ("block", "ews")]
    rules_df = compile_rules(spark, [("block", "shop.example", "/rare")], pattern_rules)
    index_df = index_rules(table(spark, "url string", zip(urls)), rules_df)
    assert dict(collect_sorted_tuples(index_df, "rule", "token")) == {
        "shop.example/rare": "shop",
        "||shop.example/news/*s": "news",
        "ews": "",
    }


def test_page_url_verdicts_query_matches_sql(spark, sample_dir, empty_dir, tmp_path):
    pages = [
        {"page_id": page_id, "url": url}
        for page_id, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    for input_dir in (sample_dir, empty_dir, write_tables(tmp_path, pages=pages)):
        verdicts_df = queries.page_url_verdicts(spark, input_dir)
        assert_matches_sql(verdicts_df, input_dir, queries_sql.PAGE_URL_VERDICTS)


def test_filter_urls_handles_edge_case_rows_and_rules(spark):
    rows = [(None, "http://a/b")] * 2 + [(1, None)]
    pages_df = with_clashing_columns(table(spark, "page_id bigint, url string", rows))
    site_rules = [
        ("allow", "A", None),
        ("block", "a", None),
        ("allow", None, "/b"),
        (None, "a", "/b"),
    ]
    result_df = filter_urls(
        pages_df, compile_rules(spark, site_rules, [("block", None)])
    )
    assert collect_sorted_tuples(result_df, "host", "verdict") == [
        ("", "allow"),
        ("a", "block"),
        ("a", "block"),
    ]
    assert_preserves_clashing_columns(result_df, "host")
    assert (
        collect_sorted_tuples(
            filter_urls(pages_df, compile_rules(spark), "block"), "verdict"
        )
        == [("block",)] * 3
    )


def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(queries.page_url_verdicts(spark, sample_dir)))
    assert not re.search("Python|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))
