"""Brute-force reference model for queries SQL cannot express, run one row or crawl at a time."""

from __future__ import annotations

from collections import Counter, defaultdict
from copy import copy
from functools import cache
from itertools import groupby
from operator import itemgetter

from tests.support import by_hand, dom
from tests.support.by_hand import FIELD_TYPES, key_of, validate_records
from tests.support.tables import read_rows

FETCH_ORDER_KEY = itemgetter("fetched_at", "page_id", "row_num")


def group_by(rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def latest(dates):
    return max(filter(None, dates), default=None)


def is_after_watermark(date, watermark) -> bool:
    return date is not None and (watermark is None or date > watermark)


def is_successful_page(page: dict) -> bool:
    return page["html"] is not None and (page["http_status"] or 400) < 400


def requested_pages(run: dict) -> int:
    return 9 if run["num_pages"] is None else run["num_pages"]


def max_created_at(records):
    return latest(
        by_hand.parse_date_lenient(record["created_at"]) for record in records
    )


def format_key_examples(keys) -> list[tuple]:
    return [(f"{title}|{date}|{link}", None) for _, title, date, link in keys]


def most_common(values) -> list[tuple]:
    return sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))


def load_new_records(keys: set, valid: list[dict]) -> tuple[list[dict], dict]:
    """Add new keys to ``keys`` in place. Return the first record per added key and load counts."""
    new_records = [record for record in valid if record["key"] not in keys]
    deduplicated = [group[0] for group in group_by(new_records, "key").values()]
    inserted = [record for record in deduplicated if len(record["entity"]) <= 255]
    keys.update(record["key"] for record in inserted)
    return inserted, {
        "stored_duplicates": len(valid) - len(new_records),
        "batch_duplicates": len(new_records) - len(deduplicated),
        "inserted": len(inserted),
    }


@cache
def model_of(folder: str) -> ReferenceModel:
    return ReferenceModel(folder)


class ReferenceModel:
    """Compute expected query results.

    Each public method returns the rows for the query of the same name, possibly with extra columns.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._agencies = {row["entity"]: row for row in self._table("agencies")}
        self._runs = self._table("crawl_runs", "started_at", "run_id")
        self._pages = self._table("listing_pages", "page_id")
        for page in self._pages:
            cells = dom.listing_cells(page["html"]) if is_successful_page(page) else []
            page["rows"] = [page | row for row in cells]
            page["records"] = self._extract(page["rows"], "fetched_at")
        self._pages_by_run = group_by(self._pages, "run_id", "entity")
        self._valid = validate_records(self.extract_records())
        self._stored = self._table("regulations")
        self._keys = frozenset(map(key_of, self._stored))
        self._marks = {
            entity: latest(row["created_at"] for row in rows)
            for entity, rows in group_by(self._stored, "entity").items()
        }

    def _table(self, name: str, *order_by: str) -> list[dict]:
        rows = read_rows(self._folder, name)
        return sorted(rows, key=itemgetter(*order_by)) if order_by else rows

    def _extract(self, rows: list[dict], time_col: str) -> list[dict]:
        origins = {
            entity: agency["origin"] for entity, agency in self._agencies.items()
        }
        accepted = [row for row in rows if by_hand.reject_reason(row) is None]
        return [
            by_hand.extract(r, origins.get(r["entity"], ""), r[time_col])
            for r in accepted
        ]

    def _pages_of(self, run: dict) -> list[dict]:
        return self._pages_by_run[run["run_id"], run["entity"]]

    def _answers(self, run: dict) -> list[dict]:
        """Return the recorded response for each request in a run, or an empty one if missing."""
        if not (agency := self._agencies.get(run["entity"])):
            return []
        page_suffixes = [f"&page={n}" for n in range(1, requested_pages(run))]
        recorded = group_by(self._pages_of(run), "url")
        empty_response = {"http_status": None, "records": []}
        urls = [agency["listing_url"] + suffix for suffix in ["", *page_suffixes]]
        return [
            [*recorded[url], empty_response][0] | {"page_num": n}
            for n, url in enumerate(urls)
        ]

    def _records_of(self, run: dict, max_pages: int) -> list[dict]:
        pages = [
            page for page in self._pages_of(run) if 0 <= page["page_num"] < max_pages
        ]
        return [record for page in pages for record in page["records"]]

    def _gate(self, run: dict, watermark) -> dict:
        latest_date = max_created_at(
            self._records_of(run, min(3, requested_pages(run)))
        )
        status = (
            "new_content_found"
            if is_after_watermark(latest_date, watermark)
            else "no_new_content"
        )
        return run | {
            "mark": watermark,
            "newest_seen": latest_date,
            "has_new_content": is_after_watermark(latest_date, watermark),
            "content_check": "forced_scrape" if run["force_scrape"] else status,
            "is_open": run["force_scrape"]
            or is_after_watermark(latest_date, watermark),
            "records": self._records_of(run, requested_pages(run)),
        }

    def valid_records(self):
        return self._valid

    def parse_listing_rows(self):
        return [row for page in self._pages for row in page["rows"]]

    def extract_records(self):
        return [record for page in self._pages for record in page["records"]]

    def parse_rows_by_selector(self):
        for page in self._table("pages"):
            for row_num, row in enumerate(dom.find_rows(page["html"], "nav", "li"), 1):
                anchor = row.first("a")
                yield page | {
                    "row_num": row_num,
                    "raw_title": anchor and anchor.text(),
                    "href": anchor and anchor.attributes.get("href"),
                    "title": anchor and by_hand.clean(anchor.text()),
                }

    def extract_from_page_files(self):
        for file in self._table("page_files"):
            encoding, html = by_hand.decode(file["body"] or b"")
            rows = [
                file | row | {"encoding": encoding} for row in dom.listing_cells(html)
            ]
            yield from self._extract(rows, "saved_at")

    def extraction_rejects(self):
        for row in self.parse_listing_rows():
            if reason := by_hand.reject_reason(row):
                yield row | {"reason": reason}

    def extraction_stats(self):
        for pages in group_by(self._pages, "run_id").values():
            pages = sorted(pages, key=itemgetter("page_num"))
            record_counts = [len(page["records"]) for page in pages]
            for index, page in enumerate(pages):
                yield page | {
                    "rows_found": len(page["rows"]),
                    "records_kept": record_counts[index],
                    "running_total": sum(record_counts[: index + 1]),
                    "run_total": sum(record_counts),
                }

    def ingest_listings(self):
        inserted, _ = load_new_records(set(self._keys), self._valid)
        max_id = max((row["id"] for row in self._stored), default=0)
        max_link_id = max(
            (row["id"] for row in self._table("regulations_component")), default=0
        )
        for n, record in enumerate(inserted):
            link = {"link_id": max_link_id + len(inserted) - n, "components_id": 7}
            yield record | link | {"id": max_id + n + 1}

    def load_report(self):
        linked_ids = {
            row["regulations_id"] for row in self._table("regulations_component")
        }
        stored_by_entity = group_by(self._stored, "entity")
        for entity, valid in group_by(self._valid, "entity").items():
            inserted, counters = load_new_records(set(self._keys), valid)
            stored, documents = stored_by_entity[entity], group_by(valid, "key")
            repaired = [
                r
                for r in stored
                if key_of(r) in documents and r["id"] not in linked_ids
            ]
            counters = {"processed": len(valid), "existing": len(stored)} | counters
            counters |= {"links_new": len(inserted), "links_repaired": len(repaired)}
            sections = {
                "counts": counters.items(),
                "stored_duplicate": format_key_examples(
                    r["key"] for r in valid if r["key"] in self._keys
                )[:3],
                "new": format_key_examples(
                    key for key in documents if key not in self._keys
                )[:10],
                "gtype": most_common(record["gtype"] for record in inserted),
                "created_at": most_common(
                    str(record["created_at"]) for record in inserted
                )[:5],
            }
            for section, items in sections.items():
                for rank, (item, amount) in enumerate(items, 1):
                    position = {"entity": entity, "section": section, "place": rank}
                    yield position | {"item": item, "amount": amount}

    def backfill_listings(self):
        recorded = group_by(
            sorted(self._pages, key=itemgetter("fetched_at")), "entity", "url"
        )
        empty_response = {"http_status": None, "rows": [], "records": []}
        for entity, agency in self._agencies.items():
            pages = []
            while len(pages) < 3 or any(page["rows"] for page in pages[-3:]):
                url = agency["listing_url"] + (f"&page={len(pages)}" if pages else "")
                pages.append([empty_response, *recorded[entity, url]][-1])
            records = [record for page in pages for record in page["records"]]
            inserted, _ = load_new_records(
                set(self._keys), valid := validate_records(records)
            )
            yield {
                "entity": entity,
                "pages_walked": len(pages),
                "pages_ok": sum((page["http_status"] or 400) < 400 for page in pages),
                "extracted": len(records),
                "valid": len(valid),
                "inserted": len(inserted),
                "oldest_inserted": min(
                    (row["created_at"] for row in inserted), default=None
                ),
            }

    def repeat_load(self):
        keys = set(self._keys)
        row_counts = Counter(row["entity"] for row in self._stored)
        for attempt in (1, 2):
            for entity, valid in group_by(self._valid, "entity").items():
                _, counters = load_new_records(keys, valid)
                totals = {"processed": len(valid), "existing": row_counts[entity]}
                yield counters | totals | {"attempt": attempt, "entity": entity}
                row_counts[entity] += counters["inserted"]

    def crawl_and_ingest(self):
        keys = set(self._keys)
        row_counts = Counter(row["entity"] for row in self._stored)
        for run in self._runs:
            pages = [
                page
                for page in self._answers(run)[:25]
                if (page["http_status"] or 400) < 400
            ]
            records = [record for page in pages for record in page["records"]]
            _, counters = load_new_records(keys, valid := validate_records(records))
            totals = {
                "pages_ok": len(pages),
                "extracted": len(records),
                "valid": len(valid),
            }
            yield run | counters | totals | {"existing": row_counts[run["entity"]]}
            row_counts[run["entity"]] += counters["inserted"]

    def new_content_check(self):
        return [self._gate(run, self._marks.get(run["entity"])) for run in self._runs]

    def gated_ingest(self):
        runs = self.new_content_check()
        records = [
            record for run in runs if run["is_open"] for record in run["records"]
        ]
        records.sort(key=itemgetter("page_id", "row_num"))
        inserted, _ = load_new_records(set(self._keys), validate_records(records))
        scraped, added = (
            Counter(row["run_id"] for row in rows) for rows in (records, inserted)
        )
        for run in runs:
            run_id = run["run_id"]
            yield run | {
                "records_scraped": scraped[run_id],
                "records_inserted": added[run_id],
            }

    def gated_crawl(self):
        responses = {
            (run["run_id"], run["entity"]): self._answers(run) for run in self._runs
        }
        crawl_model = copy(self)
        crawl_model._pages_by_run = responses
        for run in crawl_model.gated_ingest():
            page_count = len(responses[run["run_id"], run["entity"]])
            yield run | {
                "pages_requested": page_count if run["is_open"] else min(3, page_count)
            }

    def gate_missed_records(self):
        records = [
            run | record
            for run in self.new_content_check()
            for record in run["records"]
        ]
        for key, group in group_by(validate_records(records), "key").items():
            if key not in self._keys and not any(row["is_open"] for row in group):
                run_ids = {row["run_id"] for row in group}
                yield group[0] | {
                    "shut_runs": len(run_ids),
                    "first_run_id": min(run_ids),
                }

    def replay_gated_runs(self):
        keys = set(self._keys)
        watermarks = dict(self._marks)
        for run in self._runs:
            run = self._gate(run, before := watermarks.get(run["entity"]))
            valid = validate_records(run["records"]) if run["is_open"] else []
            new_keys = {record["key"] for record in valid} - keys
            keys |= new_keys
            watermarks[run["entity"]] = after = latest(
                [before, *(key[2] for key in new_keys)]
            )
            yield run | {
                "mark_before": before,
                "records_inserted": len(new_keys),
                "mark_after": after,
            }

    def ingest_funnel(self):
        valid_by_entity = group_by(self._valid, "entity")
        for entity, pages in group_by(self._pages, "entity").items():
            keys = [record["key"] for record in valid_by_entity[entity]]
            new_keys = [key for key in keys if key not in self._keys]
            yield {
                "entity": entity,
                "page_count": len(pages),
                "failed_pages": sum(not is_successful_page(page) for page in pages),
                "rows_found": sum(len(page["rows"]) for page in pages),
                "extracted": sum(len(page["records"]) for page in pages),
                "valid": len(keys),
                "stored_duplicates": len(keys) - len(new_keys),
                "batch_duplicates": len(new_keys) - len(set(new_keys)),
                "new_records": len(set(new_keys)),
            }

    def record_sightings(self):
        for group in group_by(sorted(self._valid, key=FETCH_ORDER_KEY), "key").values():
            yield group[0] | {
                "first_seen": group[0]["fetched_at"],
                "last_seen": group[-1]["fetched_at"],
                "sightings": len(group),
                "run_count": len({row["run_id"] for row in group}),
                "summary_versions": len({row["summary"] for row in group} - {None}),
                "latest_summary": group[-1]["summary"],
            }

    def run_listing_diff(self):
        valid_by_run = group_by(self._valid, "run_id", "entity")
        last_run_by_entity = {}
        for run in self._runs:
            current_keys = {
                record["key"] for record in valid_by_run[run["run_id"], run["entity"]]
            }
            previous_run_id, previous_keys = last_run_by_entity.get(
                run["entity"], (None, set())
            )
            last_run_by_entity[run["entity"]] = run["run_id"], current_keys
            yield run | {
                "previous_run_id": previous_run_id,
                "appeared": len(current_keys - previous_keys),
                "stayed": len(current_keys & previous_keys),
                "vanished": len(previous_keys - current_keys),
            }

    def crawl_depth_yield(self):
        depth_key = itemgetter("entity", "page_num")
        documents = group_by(sorted(self._valid, key=FETCH_ORDER_KEY), "key")
        new_counts = Counter(
            depth_key(rows[0])
            for key, rows in documents.items()
            if key not in self._keys
        )
        valid_counts = Counter(map(depth_key, self._valid))
        for (entity, page_num), page_count in Counter(
            map(depth_key, self._pages)
        ).items():
            depths = [depth for name, depth in new_counts.elements() if name == entity]
            cumulative_count = sum(depth <= page_num for depth in depths)
            yield {
                "entity": entity,
                "page_num": page_num,
                "page_count": page_count,
                "valid": valid_counts[entity, page_num],
                "finds": new_counts[entity, page_num],
                "cumulative_share": cumulative_count / len(depths) if depths else None,
            }

    def layout_break_alerts(self):
        def count_items(run: dict, field: str) -> int:
            return sum(len(page[field]) for page in self._pages_of(run))

        for entity, runs in group_by(self._runs, "entity").items():
            runs_with_rows = [run for run in runs if count_items(run, "rows")]
            by_status = groupby(
                runs_with_rows, lambda run: count_items(run, "records") > 0
            )
            streaks = [list(streak) for _, streak in by_status]
            for streak, next_streak in zip(streaks, [*streaks[1:], None], strict=False):
                if not count_items(streak[0], "records"):
                    yield {
                        "first_run_id": streak[0]["run_id"],
                        "entity": entity,
                        "broken_since": streak[0]["started_at"],
                        "broken_runs": len(streak),
                        "rows_lost": sum(count_items(run, "rows") for run in streak),
                        "recovered_at": next_streak and next_streak[0]["started_at"],
                    }

    def stream_new_content(self):
        probed_pages = [page for page in self._pages if 0 <= page["page_num"] <= 2]
        for entity, pages in group_by(probed_pages, "entity").items():
            watermark = self._marks.get(entity)
            new_content_times = [
                page["fetched_at"]
                for page in pages
                if is_after_watermark(max_created_at(page["records"]), watermark)
            ]
            yield {
                "entity": entity,
                "probed_pages": len(pages),
                "mark": watermark,
                "newest_seen": latest(
                    max_created_at(page["records"]) for page in pages
                ),
                "pages_with_news": len(new_content_times),
                "first_news_at": min(new_content_times, default=None),
            }

    def merge_sources(self):
        messages = self._table("handoff_payloads", "payload_id")
        sources = {
            "pages": self.extract_records(),
            "cells": self._extract(
                self._table("listing_cells", "row_id"), "scraped_at"
            ),
            "records": self._table("scraped_records", "record_id"),
            "handoffs": [
                row
                for message in messages
                for row in by_hand.parse_payload(message["payload"])
            ],
        }
        merged = [
            row | {"first_source": name}
            for name, rows in sources.items()
            for row in rows
        ]
        for key, group in group_by(validate_records(merged), "key").items():
            yield group[0] | {
                "copies": len(group),
                "source_count": len({row["first_source"] for row in group}),
                "already_stored": key in self._keys,
            }

    @staticmethod
    def _judge(record: dict, rules: list[dict]) -> tuple[list[str], list[str]]:
        """Return the invalid fields and the required fields that are null after validation."""
        invalid, missing = [], []
        for rule in rules:
            name = rule["field_name"]
            raw = record[name] if name in FIELD_TYPES else None
            if by_hand.apply_rule(raw, rule["field_type"], rule["regex"]) is None:
                invalid += [name] * (raw is not None)
                missing += [name] * bool(rule["is_required"])
        return invalid, sorted(missing)

    def validate_by_rule_sets(self):
        records = self._table("scraped_records")
        for rules in group_by(self._table("validation_rules"), "rule_set").values():
            results = [self._judge(record, rules) for record in records]
            dropped_count = sum(bool(missing) for _, missing in results)
            for rule in rules:
                yield rule | {
                    "invalid_count": sum(
                        rule["field_name"] in invalid for invalid, _ in results
                    ),
                    "total_input_rows": len(records),
                    "total_valid_rows": len(records) - dropped_count,
                    "total_dropped_rows": dropped_count,
                }

    def rule_change_impact(self):
        rule_sets = group_by(self._table("validation_rules"), "rule_set")
        for record, *_ in group_by(
            self._table("scraped_records"), "record_id"
        ).values():
            _, missing_before = self._judge(record, rule_sets["default"])
            for name in ("strict", "lenient"):
                _, missing_after = self._judge(record, rule_sets[name])
                if bool(missing_before) != bool(missing_after):
                    yield record | {
                        "rule_set": name,
                        "effect": "newly_kept" if missing_before else "newly_dropped",
                        "deciding_fields": ",".join(missing_before or missing_after),
                    }
