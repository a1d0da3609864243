"""Generate small random tables with a high density of edge cases.

All data is synthetic, and much of it is deliberately malformed. Documents are sampled from a
small pool to produce overlap between sources and stored rows, duplicate keys and sort ties.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from html import escape
from random import Random

ORIGIN = "https://example.org"
LISTING = f"{ORIGIN}/n?t=1"

KNOWN_ENTITIES = ["Faros", "Faros ", 'Canales, "Ríos" y Más', "", "L" * 256, "😀" * 255]
ENTITIES = (
    ["Faros"] * 6
    + KNOWN_ENTITIES
    + ["Sin sitio", "CANALES, RIOS Y MAS", "FAROS", "\uffe0"]
)

# The middle timestamp falls in a daylight saving gap in the test session's time zone.
DAYS = [
    datetime(2022, 9, 11) + timedelta(days=offset)
    for offset in (-300, -2, -1, 0, 1, 2, 600)
]

EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "ayer",
    "2022",
    "2022-02-30",
    "0000-01-01",
    "22-07-29",
    "2022-07-29 10:00",
    "2022-07-29 24:00:00",
    "2022-07-29 23:59:60",
    "2022-07-29T23:30:00-05:00",
    "２０２２-07-29",
    "2022-07-29 23:30:00Z",
    "3 OCT 2021",
    "31/4/2021",
    "//",
    "2031-01-01 tarde",
    "123/456/2022",
    "0001-01-01",
    "1582-10-10 1:2:3",
]
EDGE_CASE_TITLES = [
    None,
    "",
    "  ",
    "“”",
    "x" * 65,
    "x" * 66,
    "😀" * 65,
    "x" * 65 + "\n",
    "dos\nlíneas",
    "a\rb",
    "RESOLUCIO\u0301N 1",
    "Decreto sobre resolucion",
    "‟cita\u200b",
    "a|b",
]
EDGE_CASE_LINKS = [
    None,
    "",
    "doc.pdf",
    "httpdocs/a",
    "https://example.org/a%20b.pdf",
    "https://example.org/a b",
    "http://localhost/x",
    "HTTP://example.org/a",
    "http://a.b",
    "http://a.bc",
    "http://a.%bc",
    "https://example.org/pendiente",
    "https://example.org/resolución.pdf",
]
SUMMARIES = [
    None,
    "",
    " ",
    "POR LA CUAL SE ADOPTA",
    "¿QUÉ ES?",
    "él «dice»\u00a0 así",
    "otra versión",
    'coma, "comillas" y \\ barra\\',
    "uno\r\ndos\nrtres\r",
    "\rsolo",
    "  relleno  ",
    "NaN",
    "#1",
    '"',
    "a < b & c",
    "cifra 1e3, 14.50}",
    "a\x00b",
    "\\N",
]
CODES = ["14", "15"] * 8 + [None, " +14 ", "1_3", "14.0", "", "-2147483648", "9" * 20]
FLAGS = ["True", "false", " YES ", "n", "1", "si", "t", "", None]


class _DataGenerator(Random):
    def sometimes(self, default, alternatives: list, probability: float = 0.12):
        return self.choice(alternatives) if self.random() < probability else default

    def moment(self) -> datetime:
        return datetime(
            2024, 9, self.randint(7, 9), 0, 30, 0, self.choice([0, 999_999])
        )

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(1, count + 9), *range(2**33, 2**33 + 20)], count)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 6) + rows[:1] * 4

    def document(self, entity: str | None = None) -> dict:
        number = self.randrange(45)
        doc_type = ["Decreto", "RESOLUCIÓN", "Circular"][number % 3]
        citation = f"Se MODIFICA el decreto {self.randrange(0, 45, 3)} de 2022, y más"
        title = f"{doc_type} {number} de 2022"
        url = f"https://example.org/{number}.pdf"
        alternate_url = f"https://example.org/{self.randrange(45)}.pdf"
        return {
            "entity": self.choice(ENTITIES) if entity is None else entity,
            "title": self.sometimes(
                title, EDGE_CASE_TITLES + [f"\u2003{title}\x1f"] * 6
            ),
            "created_at": self.sometimes(DAYS[number % len(DAYS)], DAYS),
            "external_link": self.sometimes(
                url, EDGE_CASE_LINKS + [f" {url}\n", alternate_url] * 4
            ),
            "summary": self.sometimes(citation, SUMMARIES, 0.6),
        }

    def record(self) -> dict:
        document = self.document()
        date = document["created_at"]
        date_strings = [
            f"{date:%Y-%m-%d}",
            str(date),
            f" {date.year}-{date.month}-{date.day}\t0:0:0",
        ]
        can_overflow = document["entity"] in ("Sin sitio", "Faros ")
        return document | {
            "entity": self.sometimes(document["entity"], [None], 0.03),
            "created_at": self.sometimes(self.choice(date_strings), EDGE_CASE_DATES),
            "update_at": self.sometimes("2024-09-08 00:30:00", EDGE_CASE_DATES),
            "is_active": self.choice(FLAGS),
            "gtype": self.choice(["link", "Link", "", None, "g" * (50 + can_overflow)]),
            "rtype_id": self.sometimes(
                self.choice(CODES), [str(2**31 - 1 + can_overflow)], 0.05
            ),
            "classification_id": self.choice(CODES),
        }

    def regulation(self, row_id: int) -> dict:
        document = self.document(
            self.choice([name for name in ENTITIES[:-1] if len(name) < 256])
        )
        date = min(document["created_at"], DAYS[4])
        return document | {
            "id": row_id,
            "entity": self.sometimes(document["entity"], [None]),
            "created_at": self.sometimes(
                date, [None, date - timedelta(microseconds=1)]
            ),
            "update_at": self.choice(
                [None, self.moment(), DAYS[0] - timedelta(seconds=1.5)]
            ),
            "is_active": self.choice([True, False, None]),
            "gtype": self.choice(["link", "link", "pdf", "", None]),
            "rtype_id": self.choice([14, 15, 3, None]),
            "classification_id": self.choice([13, None]),
        }

    def cells(self, entity: str) -> dict:
        document = self.document(entity)
        date = document["created_at"]
        url = document["external_link"]
        display_date = self.sometimes(
            f"{date.day}/{date.month}/{date.year}", EDGE_CASE_DATES
        )
        return {
            "entity": entity,
            "raw_title": document["title"],
            "href": url and self.choice([url, url.removeprefix(ORIGIN)]),
            "raw_summary": document["summary"],
            "date_attr": self.sometimes(
                f"{date.isoformat()}-05:00", [None] * 4 + [""], 0.5
            ),
            "date_span": self.sometimes(display_date, [None], 0.3),
            "date_cell": self.sometimes(f"{date:%Y-%m-%d}", EDGE_CASE_DATES, 0.5),
        }

    def row_markup(self, entity: str) -> str:
        cells = {
            name: value and escape(value) for name, value in self.cells(entity).items()
        }

        def render(template: str, name: str) -> str:
            return "" if cells[name] is None else template.format(cells[name])

        anchor = f"<A title='a > b'{render(' HREF="{}"', 'href')}>{{}}</a>"
        span = f"<span class='x date-display-single'{render(' content="{}"', 'date_attr')}>{{}}"
        contents = {
            self.sometimes("title", ["title active", "nombre"], 0.05): render(
                anchor, "raw_title"
            ),
            "body": render(
                self.sometimes("{}", ["<p>{} <b>y</b><!-- no --><br>"]), "raw_summary"
            ),
            "field-fecha--1": render(span, "date_span") or render("{}", "date_cell"),
        }
        columns = [
            f'<td class="views-field views-field-{k}">{v}</td>'
            for k, v in contents.items()
        ]
        return f"<tr>{''.join(columns)}{self.sometimes('</tr>', ['', '</font></tr>'])}"

    def page_markup(self, entity: str, layout_changed: bool = False) -> str | None:
        rows = "\n".join(self.row_markup(entity) for _ in range(self.randrange(6)))
        rows = rows.replace("field-title", "field-nombre") if layout_changed else rows
        html = f"<script>'<tbody><tr>'</script><table><tbody>{rows}</table><tbody><tr></tr>"
        return self.sometimes(html, [None, "", html[: self.randrange(len(html))]])

    def pages_of(self, run: dict) -> list[dict]:
        layout_changed = self.random() < 0.3
        return [
            {
                "run_id": self.sometimes(run["run_id"], [-1], 0.03),
                "entity": (entity := self.sometimes(run["entity"], ENTITIES, 0.05)),
                "page_num": page_num,
                "url": LISTING + (f"&page={page_num}" if page_num else ""),
                "fetched_at": self.moment(),
                "http_status": self.sometimes(200, [None, 399, 400, 503]),
                "html": self.page_markup(entity, layout_changed),
            }
            for page_num in self.sample(
                [0, 0, 1, 1, 2, 3, 4, 8, 9, 26, -1], self.randrange(7)
            )
        ]

    def page_file(self, file_id: int) -> dict:
        entity = self.choice(ENTITIES)
        charsets = ["utf-8", "ISO-8859-1", "Windows-1252"]
        declared_charset = self.choice(charsets + ["koi8"])
        head = self.choice(["", " " * 1024]) + f"<META charset='{declared_charset}'>"
        text = self.choice(["", head]) + (self.page_markup(entity) or "")
        body = text.encode(self.choice(charsets + ["utf-8-sig"]), "xmlcharrefreplace")
        body = self.sometimes(body, [None, b"", body + b"\x81", body + b"\x93"], 0.3)
        return {
            "file_id": file_id,
            "entity": entity,
            "saved_at": self.moment(),
            "body": body,
        }

    def payload(self) -> str | None:
        def add_schema_drift(record: dict) -> dict:
            sampled_fields = dict(
                self.sample(sorted(record.items()), self.choice([10, 10, 9]))
            )
            extra_fields = {"origen": {"title": "otro"}, "Title": [1, None]}
            typed_fields = {
                "rtype_id": self.choice([14, 14.0, float("nan")]),
                "is_active": True,
            }
            return sampled_fields | self.choice([{}, extra_fields, typed_fields])

        text = json.dumps(
            [add_schema_drift(self.record()) for _ in range(self.randrange(9))]
        )
        malformed = [
            None,
            "",
            text[:-1],
            text + "]",
            '{"title": "a"}',
            "[{}, null]",
            "[1]",
        ]
        return self.sometimes(text, malformed, 0.25)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    gen = _DataGenerator(seed)
    runs = [
        {
            "run_id": run_id,
            "entity": gen.choice(ENTITIES),
            "started_at": gen.moment(),
            "num_pages": gen.choice([None, -1, 0, 1, 2, 3, 5, 5, 30, 30]),
            "force_scrape": gen.choice([True, False, False, None]),
        }
        for run_id in gen.ids(90)
    ]
    pages = [page for run in runs for page in gen.pages_of(run)]
    regulations = [gen.regulation(row_id) for row_id in gen.ids(160)]
    max_id = max(row["id"] for row in regulations)
    parent_ids = [row["id"] for row in regulations] + [None, -5, max_id + 1] * 3
    menu = "<nav><ul><li><a href='/a?x=1&amp;y'> “Inicio” <li><a>Otro</a><li></ul></nav><nav><li>"
    rules = [
        ("default", "title", "string", True, "^.{1,65}$"),
        ("default", "external_link", "url", True, None),
        ("default", "created_at", "date", True, ""),
        ("strict", "title", None, True, r"(?P<kind>Decreto|RESOLUCI\wN) \d{,1} "),
        ("strict", "is_active", "boolean", True, "True"),
        ("strict", "rtype_id", "integer", None, r"1[45]\Z"),
        ("strict", "created_at", "date", True, "2022-09-11 00:00:00$"),
        ("draft", "gtype", "number", False, "(link"),
        ("draft", "record_id", "integer", True, None),
        ("draft", "Title", "string", False, "x"),
    ]
    rule_columns = ("rule_set", "field_name", "field_type", "is_required", "regex")
    return {
        "agencies": [
            {"entity": name, "origin": ORIGIN, "listing_url": LISTING}
            for name in KNOWN_ENTITIES
        ],
        "validation_rules": [
            dict(zip(rule_columns, rule, strict=True)) for rule in rules
        ],
        "crawl_runs": runs,
        "listing_pages": [
            page | {"page_id": n}
            for page, n in zip(pages, gen.ids(len(pages)), strict=True)
        ],
        "page_files": [gen.page_file(file_id) for file_id in gen.ids(80)],
        "listing_cells": gen.with_repeats(
            [
                gen.cells(gen.choice(ENTITIES))
                | {"row_id": n, "scraped_at": gen.moment()}
                for n in gen.ids(250)
            ]
        ),
        "scraped_records": gen.with_repeats(
            [
                gen.record()
                | {"record_id": n, "batch_id": n // 50, "received_at": gen.moment()}
                for n in gen.ids(500)
            ]
        ),
        "handoff_payloads": gen.with_repeats(
            [
                {"payload_id": n, "sent_at": gen.moment(), "payload": gen.payload()}
                for n in gen.ids(60)
            ]
        ),
        "regulations": regulations,
        "regulations_component": [
            {
                "id": link_id,
                "regulations_id": gen.choice(parent_ids),
                "components_id": gen.choice([7, 7, 7, 2, 10, None]),
            }
            for link_id in gen.ids(230)
        ],
        "pages": [
            {"page_id": n, "html": html}
            for n, html in enumerate([None, "<li>", menu, menu[:60]])
        ],
    }
