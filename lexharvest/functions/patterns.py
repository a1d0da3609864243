"""Regex matching for rule file patterns, which use Python syntax.

Simple patterns have the same semantics in Java and run on the JVM. All others use Python's ``re``:
Java interprets some syntax differently, and its engine overflows the stack on repeated groups.
"""

from __future__ import annotations

import logging
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

log = logging.getLogger(__name__)

_JAVA_SAFE_PATTERN = re.compile(
    r"""(?:
        \(\?: | \((?!\?) | [)|^$]           # structure, none of which is repeated
      | (?: [\w !"\#%&',/:;<=>@`~.-]        # a literal or a dot
          | \\[!-/:-@\[-^`{-~]              # escaped punctuation
          | \[ \^?+ (?:\w-\w | [\w !"\#$%'()*+,./:;<=>?@])++ -? \]
        ) (?: [*+?] | \{[0-9]+,?[0-9]*\} )?
    )*+""",
    re.VERBOSE,
)

# Java may recurse once for each character of a pattern and for each counted repetition.
_MAX_DEPTH = 1000


def is_java_safe(pattern: str) -> bool:
    """Return whether a valid Python pattern can safely run on Java's regex engine."""
    repetitions = sum(map(int, re.findall(r"([0-9]+),?\}", pattern)))
    return (
        len(pattern) + repetitions <= _MAX_DEPTH
        and _JAVA_SAFE_PATTERN.fullmatch(pattern) is not None
    )


def matches_at_start(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches at the start of ``text``. Invalid patterns never match."""
    try:
        compiled = re.compile(pattern)
    except (re.error, OverflowError, RecursionError, ValueError) as error:
        log.warning("pattern %r is malformed and fails every value: %s", pattern, error)
        return lit(False)
    if is_java_safe(pattern):
        # (?d) enables UNIX_LINES, so only a line feed counts as a line terminator.
        return text.rlike(rf"(?d)\A(?:{pattern})")

    @arrow_udf("boolean")
    def match_pattern(texts: pa.Array) -> pa.Array:
        matches = [
            (
                None
                if value is None
                else bool(compiled.match(value.decode("utf-8", "replace")))
            )
            for value in texts.to_pylist()
        ]
        return pa.array(matches, pa.bool_())

    return match_pattern(text.cast("binary"))
