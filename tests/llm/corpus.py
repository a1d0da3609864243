"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from lexharvest.llm.frames import arrow_schema, to_record_batch
from lexharvest.llm.tokens import DEFAULT_TOKENIZER

# The operators' intermediate and output column names, plus some names that need quoting.
CLASHING_NAMES = (
    "row",
    "doc",
    "count",
    "counts",
    "cut",
    "spans",
    "owner",
    "fingerprint",
    "copy",
    "stratum",
    "level",
    "found",
    "token",
    "won",
    "which",
    "group",
    "lane",
    "identity",
    "rank",
    "place",
    "part",
    "page",
    "payload",
    "content",
    "length",
    "start",
    "item_id",
    "_salt",
    "_kept",
    "kept",
    "score",
    "host",
    "shard",
    "slot",
    "removed",
    "a.b",
    "two words",
)


def table(spark, schema: str, rows: Iterable[tuple]):
    return spark.createDataFrame(
        pa.table(to_record_batch(list(rows), arrow_schema(schema)))
    )


def documents(spark, rows: Iterable[tuple]):
    """Build a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, "doc_id bigint, text string", rows).withColumns(
        {"lang": lit("en"), "n_chars": F.length("text").cast("bigint")}
    )


def with_clashing_columns(df):
    extra_columns = dict.fromkeys(CLASHING_NAMES, lit("mine"))
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def assert_preserves_clashing_columns(result_df, *overwritten_columns: str) -> None:
    for row in result_df.collect():
        assert {name for name in CLASHING_NAMES if row[name] != "mine"} == set(
            overwritten_columns
        )


def random_text(rng: Random, num_words: int) -> str:
    """Generate a text of synthetic words, some with two-byte UTF-8 characters."""
    syllables = ["ba", "ke", "mi", "no", "ru", "sé", "ta", "vo", "zu", "ña", "pe", "do"]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, a long text and duplicate rows and IDs."""
    rng = Random(7)
    duplicate_row = (-4, random_text(rng, 80))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\x0b\x0c\r"),
        duplicate_row,
        duplicate_row,
        (-5, random_text(rng, 60)),
        (-5, random_text(rng, 70)),
        (None, random_text(rng, 90)),
        (None, None),
        (2**62, random_text(rng, 40_000)),
        (-6, "\x00 É\u00a0É 漢字 😀\x1c\x85 \ufeff" * 30),
    ]


def override_chunk_length(length: int):
    """Temporarily patch the chunk length so that even short texts exercise chunk boundaries."""
    return patch("lexharvest.llm.stretches.STRETCH_LENGTH", length)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
