"""Validation rules, read from a YAML file, a mapping or a table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from importlib import resources
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame

from lexharvest.functions.links import URL_PUNCTUATION

# Rules compile to Spark expressions; this soft limit per query keeps planning fast.
RULES_PER_PASS = 200


@dataclass(frozen=True)
class Rule:
    """Validation constraints for one field. Null passes every check except ``required``.

    Attributes:
        type: ``string``, ``integer``, ``boolean``, ``date`` or ``url``. Any other type leaves the
            value unchanged.
        required: whether a record is dropped if the field is missing or invalid.
        regex: a Python regular expression that must match at the start of the typed value.
        url_punctuation: characters allowed in a ``url`` besides letters, digits, ``_``, ``.``
            and ``-``.
    """

    field: str
    type: str | None = None
    required: bool = False
    regex: str | None = None
    url_punctuation: str = URL_PUNCTUATION


RuleSet = tuple[Rule, ...]


def rules_from_mapping(fields: Mapping[str, Mapping[str, Any] | None]) -> RuleSet:
    """Build rules from ``{field: {type, required, regex, url_punctuation}}``, ignoring other keys."""

    def build_rule(field: str, settings: Mapping[str, Any]) -> Rule:
        regex = settings.get("regex")
        return Rule(
            field=field,
            type=settings.get("type"),
            required=bool(settings.get("required")),
            regex=str(regex) if regex else None,
            url_punctuation=settings.get("url_punctuation", URL_PUNCTUATION),
        )

    return tuple(
        build_rule(str(field), settings or {}) for field, settings in fields.items()
    )


def load_rules(path: str | Path | None = None) -> RuleSet:
    """Load rules from a YAML file, defaulting to the one bundled with the package."""
    rule_file = (
        Path(path) if path else resources.files(__package__) / "default_rules.yaml"
    )
    return rules_from_mapping(
        yaml.safe_load(rule_file.read_text(encoding="utf-8")) or {}
    )


def iter_rule_set_groups(df: DataFrame) -> Iterator[dict[str, RuleSet]]:
    """Yield groups of named rule sets from a table with one row per ``rule_set`` and ``field_name``.

    Each group is sized for a single pass over the records, and a rule set is never split across
    groups. At least one group is always yielded.
    """
    group, rule_count = {}, 0
    for name, rows in groupby(
        df.orderBy("rule_set").toLocalIterator(), attrgetter("rule_set")
    ):
        if rule_count >= RULES_PER_PASS:
            yield group
            group, rule_count = {}, 0
        group[name] = rules_from_mapping(
            {
                r.field_name: {
                    "type": r.field_type,
                    "required": r.is_required,
                    "regex": r.regex,
                }
                for r in rows
            }
        )
        rule_count += len(group[name])
    yield group


def allow_url_characters(rules: RuleSet, characters: str) -> RuleSet:
    """Return a copy of ``rules`` that also allows ``characters`` in every ``url`` field."""
    return tuple(
        (
            replace(rule, url_punctuation=rule.url_punctuation + characters)
            if rule.type == "url"
            else rule
        )
        for rule in rules
    )
