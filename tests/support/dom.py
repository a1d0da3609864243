"""A simple, unoptimized DOM built on ``html.parser``, used to verify the HTML row parser."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def descendants(self, tag: str):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag:
                    yield child
                yield from child.descendants(tag)

    def first(self, tag: str, predicate=lambda classes: True) -> Element | None:
        for element in self.descendants(tag):
            if predicate(element.attributes.get("class", "").split()):
                return element
        return None

    def text(self) -> str:
        return "".join(
            c.strip() if isinstance(c, str) else c.text() for c in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("")]

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(
            Element(tag, {name: value or "" for name, value in attrs})
        )

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass
        self.handle_comment("")

    def handle_comment(self, data):
        self.path[-1].children.append(Element("comment"))

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        children = self.path[-1].children
        if self.path[-1].tag not in ("script", "style"):
            last_is_text = children and isinstance(children[-1], str)
            children.append(children.pop() + data if last_is_text else data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.path[0]


def find_rows(html: str | None, container_tag: str, row_tag: str) -> list[Element]:
    container = parse(html or "").first(container_tag)
    return list(container.descendants(row_tag)) if container else []


def listing_cells(html: str | None) -> list[dict]:
    """Extract the raw cell values from each row of a listing page."""

    def extract_cells(row_num: int, row: Element) -> dict:
        title, body, date = (
            row.first("td", ["views-field", f"views-field-{name}"].__eq__)
            for name in ("title", "body", "field-fecha--1")
        )
        anchor = title and title.first("a")
        span = date and date.first(
            "span", lambda classes: "date-display-single" in classes
        )
        return {
            "row_num": row_num,
            "raw_title": anchor and anchor.text(),
            "href": anchor and anchor.attributes.get("href"),
            "raw_summary": body and body.text(),
            "date_attr": span and span.attributes.get("content"),
            "date_span": span and span.text(),
            "date_cell": date and date.text(),
        }

    return [
        extract_cells(*entry) for entry in enumerate(find_rows(html, "tbody", "tr"), 1)
    ]
