"""Tests for the HTML row parser. All markup is synthetic, and most is intentionally malformed."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexharvest.schemas import CELLS
from lexharvest.sources.listings import LISTING_TABLE
from lexharvest.sources.markup import Field, Layout, RowCutter, Selector
from tests.support import dom

ANCHOR = (Selector("a"),)
FIELDS = (Field("text", ANCHOR), Field("href", ANCHOR, "href"))
MENU_LAYOUT = Layout(Selector("ul"), Selector("li"), FIELDS)

HTML_FRAGMENTS = [
    *["<tr>", "</tr>", "</td>", "</a>", "</span>"] * 2,
    "<td class='views-field views-field-title'>",
    "<td class='views-field views-field-body'>",
    "<td class='views-field views-field-field-fecha--1'>",
    '<TD CLASS=" views-field  views-field-title">',
    '<td class="views-field views-field-title active">',
    '<span class="x date-display-single" content>',
    "<span class=date-display-single content='2022-07-29'>",
    '<a title="a > b" href="/a?b=1&amp;c">',
    "<a href=/b href=/c>",
    *"<a> <b> </b> <br> <br/> <p/> </font> <table> </table> <tbody> </tbody>".split(),
    *[
        "<tr/>",
        "<a href='/d'/>",
        "<a href=/e/>",
        "<a href=/f />",
        "<script src='g'/>",
        "<style/>",
    ],
    "<td class='views-field views-field-body' />",
    "<span class=date-display-single content='2023-01-02'/>",
    *["<!DOCTYPE>", "<?x?>"],
    *["<!-- <tr> -->", "<script>a = '<tr>'</script>", "<STYLE>td > a {}</STYLE>"],
    *[
        "texto",
        " ",
        "\n",
        "&nbsp;",
        "&oacute;",
        "&#237;",
        "&lt;tr&gt;",
        " < ",
        ">",
        "'",
        '"',
    ],
]


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("", []),
        ("<li><a>outside</a></li>", []),
        ("<ul></ul><ul><li><a>second list</a></li></ul>", []),
        ("<ul><li></li><li><a href></a></li></ul>", [(None, None), ("", "")]),
        ("<ul><li><a>Por la <b>cual</b> se</a>", [("Por lacualse", None)]),
        ("<ul><li><a>a <!-- c --> b < c &amp;lt;</a>", [("ab < c &lt;", None)]),
        (
            "<ul><li><a href='x'>uno<li><a href=y>dos</ul>fin",
            [("unodos", "x"), ("dos", "y")],
        ),
        ("<div><ul><li><a>uno</div><li><a>dos", [("uno", None)]),
        ("<ul><li><a>uno<b title='a > b", [("uno", None)]),
        ("<ul><li><a>uno<", [("uno", None)]),
        ("<ul><li><a>uno<!-- <li>", [("uno", None)]),
        ("<ul><li><a>uno<script><li>", [("uno", None)]),
        ("<ul><li><a>uno<scripts>dos", [("unodos", None)]),
        ("<ul><li><a href='x'/>uno</a>", [("", "x")]),
        ("<ul><li><a href=x/>uno</a>", [("uno", "x/")]),
        ("<ul><li/><a>uno</a>", [(None, None)]),
        ("<ul/><li><a>uno</a>", []),
        ("<ul><li><a>uno<a/>dos</a>tres", [("unodos", None)]),
        ("<script src='x' /><ul><li><a>uno<script src=x/>dos", [("uno", None)]),
    ],
)
def test_parses_rows_from_malformed_html(html, rows):
    assert RowCutter(MENU_LAYOUT).cut(html) == rows


def test_field_without_selectors_reads_row_element():
    layout = MENU_LAYOUT._replace(fields=(Field("text", ()), Field("id", (), "id")))
    assert RowCutter(layout).cut("<ul><li id=7>uno</li></ul>") == [("uno", "7")]


def test_oversize_character_reference_does_not_drop_rows():
    oversize_ref = "&#" + "9" * 5000 + ";"
    rows = RowCutter(MENU_LAYOUT).cut(
        f"<ul><li><a>{oversize_ref}</a></li><li><a>&oacute;</a></li></ul>"
    )
    assert rows == [(oversize_ref, None), ("ó", None)]


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=15, max_size=60))
def test_matches_dom_parser_on_tag_soup(fragments):
    html = "<table><tbody><tr>" + "".join(fragments)
    expected = [
        tuple(row[name] for name in CELLS.names) for row in dom.listing_cells(html)
    ]
    assert RowCutter(LISTING_TABLE).cut(html) == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("<>/!-=\"' ali&#;x\x00ñ", max_size=60))
def test_does_not_raise_on_arbitrary_input(text):
    assert len(RowCutter(MENU_LAYOUT).cut(f"<ul><li><a>{text}")) >= 1


@pytest.mark.parametrize(
    "piece", ["<b>", "<b></i>", "<a x=", "<a x='", "<!--", "<", "<li>", "</"]
)
def test_parses_pathological_input_in_linear_time(piece):
    start_time = time.process_time()
    RowCutter(MENU_LAYOUT).cut("<ul><li>" + piece * 100_000)
    assert time.process_time() - start_time < 5
