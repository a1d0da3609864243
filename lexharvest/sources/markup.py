"""Extract rows and cells from possibly malformed HTML. Runs on executors.

Spark's XPath functions need well-formed XML, which real listings are not. This module uses
only the standard library and is pickled by value, so executors need no extra dependencies.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from html import unescape
from itertools import repeat
from typing import NamedTuple


class Selector(NamedTuple):
    """Matches elements by lowercase ``tag`` name and, optionally, CSS ``classes``."""

    tag: str
    classes: str = ""

    def accepts(self, classes: list[str]) -> bool:
        """Match a single required class by membership, or several by exact, ordered equality."""
        required = self.classes.split()
        return (
            required == classes
            if len(required) > 1
            else not required or required[0] in classes
        )


class Field(NamedTuple):
    """The text or ``attribute`` to extract, located by each selector's first match in ``path``."""

    name: str
    path: tuple[Selector, ...]
    attribute: str | None = None


class Layout(NamedTuple):
    """A site's page structure: ``fields`` are read from each ``row`` in the first ``container``."""

    container: Selector
    row: Selector
    fields: tuple[Field, ...]


# HTML size limit per RowCutter. Parsed cells and tags take several times as much memory.
_MAX_BATCH_CHARS = 1 << 20

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The rest of a start tag, in which a ">" ends the tag unless it is inside a quoted value.
_ATTRIBUTE_VALUE = r"""=\s*+ (?: "[^"]*+" | '[^']*+' | (?!["'])[^\s>]*+ )"""
_TAG_REST = rf"[^>=]*+ (?: {_ATTRIBUTE_VALUE} [^>=]*+ )*+ >"

# The rest of a self-closing tag. A trailing slash in an unquoted value is part of the value.
_SELF_CLOSED = rf"(?: [^>=]*+ {_ATTRIBUTE_VALUE} )*+ [^>=]* />"

_OPEN_TAG_REST = rf"(?=[\s/>]) (?!{_SELF_CLOSED}) {_TAG_REST}"

# Captures non-text tokens without the leading "<". The last branch matches a truncated final tag.
_MARKUP = re.compile(
    rf"""<( /[^>]*+>
          | (?i:script) {_OPEN_TAG_REST} .*? (?: </(?i:script)(?=[\s/>])[^>]*+> | \Z )
          | (?i:style) {_OPEN_TAG_REST} .*? (?: </(?i:style)(?=[\s/>])[^>]*+> | \Z )
          | [a-zA-Z] {_TAG_REST}
          | !-- .*? (?: --> | \Z )
          | [!?] [^>]*+ >
          | [a-zA-Z/!?] .*+ | \Z )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_TAG = re.compile(
    rf"(/?) ([a-zA-Z][^\s/>]*+) ( (?P<self_closed>{_SELF_CLOSED}) | {_TAG_REST} )",
    re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)


def _unescape_text(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Raised for character references with thousands of digits. Leave the text unchanged.
        return text


def _join_text(fragments: list[str]) -> str:
    joined = "".join(map(str.strip, fragments))
    return (
        "".join(map(str.strip, map(_unescape_text, fragments)))
        if "&" in joined
        else joined
    )


# A parsed tag: (name, is end tag, attributes, matching selectors).
# Void and self-closing elements have an empty name, since no end tag can match them.
_Tag = tuple[str, bool, dict[str, str], Sequence[Selector]]
_NOT_A_TAG: _Tag = ("", False, {}, ())


def _parse_tag(selectors: Iterable[Selector], token: str) -> _Tag:
    if not (tag_match := _TAG.fullmatch(token)):
        return _NOT_A_TAG
    name = tag_match[2].lower()
    if tag_match[1]:
        return name, True, {}, ()
    attributes = {
        key.lower(): _unescape_text(double_quoted or single_quoted or unquoted)
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            tag_match[3]
        )
    }
    classes = attributes.get("class", "").split()
    matched_selectors = [s for s in selectors if s.tag == name and s.accepts(classes)]
    is_empty = name in _VOID_TAGS or tag_match["self_closed"]
    return "" if is_empty else name, False, attributes, matched_selectors


def batch_pages(pages: Iterable[str]) -> Iterator[list[str]]:
    """Yield pages in order, in batches sized for one ``RowCutter``. Pages are never split."""
    batch, batch_chars = [], 0
    for page in pages:
        if batch and batch_chars + len(page) > _MAX_BATCH_CHARS:
            yield batch
            batch, batch_chars = [], 0
        batch.append(page)
        batch_chars += len(page)
    yield batch


class RowCutter:
    """Parses pages into the rows defined by a ``layout``. Never raises on malformed HTML.

    Parsed tags are cached because a site's pages repeat the same few tags. The cache is
    unbounded, so use a new instance for each small batch of pages.
    """

    def __init__(self, layout: Layout):
        self._layout = layout
        prefixes = {f.path[: n + 1] for f in layout.fields for n in range(len(f.path))}
        self._paths = sorted(prefixes, key=len)
        self._selectors = {
            layout.container,
            layout.row,
            *(path[-1] for path in prefixes),
        }
        # Caching a method would create a reference cycle and retain all tags until a full GC.
        self._tag = cache(partial(_parse_tag, self._selectors))

    def _elements(
        self, tags: list[_Tag]
    ) -> tuple[dict[Selector, list[int]], list[int]]:
        """Return the start tag positions for each selector and the end position of each element.

        An element closes at its own or an ancestor's end tag, or else at the end of the page.
        """
        starts: dict[Selector, list[int]] = {
            selector: [] for selector in self._selectors
        }
        ends = [len(tags)] * len(tags)
        open_tags: list[tuple[str, int]] = []
        depth: dict[str, int] = defaultdict(int)
        for position, (name, is_end, _, matched_selectors) in enumerate(tags):
            if is_end:
                closed_name = None if depth[name] else name
                while closed_name != name:
                    closed_name, start = open_tags.pop()
                    depth[closed_name] -= 1
                    ends[start] = position
                continue
            for selector in matched_selectors:
                starts[selector].append(position)
            if name:
                open_tags.append((name, position))
                depth[name] += 1
            else:
                ends[position] = position
        return starts, ends

    def cut(self, html: str) -> list[tuple[str | None, ...]]:
        """Return each row's field values in document order, with None if missing or '' if empty."""
        tokens = _MARKUP.split(html)
        tags = list(map(self._tag, tokens[1::2]))
        text_after = tokens[2::2]
        starts, ends = self._elements(tags)
        if not starts[self._layout.container]:
            return []
        container = starts[self._layout.container][0]
        rows = [
            row for row in starts[self._layout.row] if container < row < ends[container]
        ]

        def find_first_descendant(
            parent: int | None, candidates: list[int]
        ) -> int | None:
            if parent is None or (index := bisect_right(candidates, parent)) == len(
                candidates
            ):
                return None
            return candidates[index] if candidates[index] < ends[parent] else None

        def extract_value(element: int | None, attribute: str | None) -> str | None:
            if element is None:
                return None
            if attribute:
                _, _, attributes, _ = tags[element]
                return attributes.get(attribute)
            return _join_text(text_after[element : ends[element]])

        matches = {(): rows}
        for path in self._paths:
            matches[path] = list(
                map(find_first_descendant, matches[path[:-1]], repeat(starts[path[-1]]))
            )
        columns = [
            map(extract_value, matches[f.path], repeat(f.attribute))
            for f in self._layout.fields
        ]
        return list(zip(*columns, strict=True))
