"""Format chosen and rejected conversations as examples for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of
each form its completion, with a loss mask that marks the tokens to train on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lexharvest.llm.frames import get_column_ddl, flat_map, save, to_utf8_bytes
from lexharvest.llm.tokens import Encoder
from lexharvest.primitives.relational import lookup

# Turn numbers covered by one output row. Longer conversations are split across multiple rows.
TURNS_PER_PART = 1024

_EXAMPLE_SCHEMA = (
    "part bigint, prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>, usable boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``header``, the text, then the special token ``end_of_turn``."""

    header: str = "<|{role}|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build examples from two ``(conv_id, turn, role, text)`` tables, paired by ``conv_id``.

    ``prompt`` is the longest common prefix of turns, compared by role and text, and
    ``prompt_turns`` is its length. ``chosen`` and ``rejected`` are the remaining turns. All three
    come with token ids, and each completion has a loss mask that is true on the text and
    end-of-turn tokens of the trained role. ``usable`` is true if both masks have such a token, so
    it is false for identical or unmatched conversations. Special tokens that appear in the text
    are encoded as ordinary text.

    Turns are ordered by number (nulls first), then role and text. Duplicate rows count once. Null
    text is treated as empty, a null role as ``unknown``, and turns with a null ``conv_id`` are
    dropped. Text is never truncated. Instead, each range of ``turns_per_part`` turn numbers forms a
    ``part`` that is compared with the same part on the other side; concatenate the parts in order
    to reconstruct a pair. Other columns are ignored. Empty input returns no rows.
    """
    turns = _prepare_turns(chosen, True, turns_per_part).union(
        _prepare_turns(rejected, False, turns_per_part)
    )
    parts = lookup(
        _align_turns(turns),
        _find_divergent_parts(turns),
        ["conv_id"],
        spread_by=["part"],
    )
    n_shared = when(col("fork") < col("part"), 0).otherwise(col("shared"))
    return _render_examples(
        parts.withColumn("shared", n_shared), template, tokenizer_path
    )


def format_paired_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format already paired rows like ``format_preferences``, without a shuffle.

    Each row has a ``conv_id``, plus ``chosen`` and ``rejected`` as ordered ``(role, text)`` arrays.
    It produces one example with ``part`` 0, even if its id is null or duplicated. A null array is
    treated as empty, and a null turn as having a null role and text. Other columns are ignored.
    Empty input returns no rows.
    """

    def normalize_messages(side: str) -> Column:
        messages = transform(
            side, lambda turn: _message_struct(turn["role"], turn["text"])
        )
        return coalesce(messages, array()).alias(side)

    normalized = pairs.select(
        "conv_id", normalize_messages("chosen"), normalize_messages("rejected")
    )
    parts = normalized.withColumns({"part": lit(0), "shared": _count_shared_turns()})
    return _render_examples(parts, template, tokenizer_path)


def _render_examples(
    parts: DataFrame, template: ChatTemplate, tokenizer_path: str | None
) -> DataFrame:
    """Render each part's first ``shared`` messages as the prompt and the rest as completions."""
    encoder = Encoder(parts.sparkSession, tokenizer_path, special_as_text=True)
    end_of_turn_id = encoder.added_ids[template.end_of_turn]

    def render(
        turns: list[dict], encode: Callable
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, token ids and loss mask of ``turns``.

        Headers and texts are encoded separately so that no token crosses a mask boundary.
        """
        texts = []
        ids = [np.empty(0, np.int32)]
        mask = [np.empty(0, bool)]
        for turn in turns:
            role, text = (
                turn[name].decode("utf-8", "replace") for name in ("role", "text")
            )
            header = template.header.format(role=role or "unknown")
            header_ids = encode(header)
            body_ids = np.append(encode(text), end_of_turn_id)
            texts += [header, text, template.end_of_turn]
            ids += [header_ids, body_ids]
            mask += [
                np.zeros(len(header_ids), bool),
                np.full(len(body_ids), role == template.trained_role),
            ]
        return (
            "".join(texts),
            np.concatenate(ids).astype(np.int32),
            np.concatenate(mask),
        )

    def format_pair(
        conv_id, part: int, n_shared: int, chosen_turns: list, rejected_turns: list
    ) -> Iterator[tuple]:
        # Cache encodings because headers repeat, as do user turns across the two completions.
        encode = cache(encoder.encode)
        prompt, prompt_ids, _ = render(chosen_turns[:n_shared], encode)
        chosen = render(chosen_turns[n_shared:], encode)
        rejected = render(rejected_turns[n_shared:], encode)
        usable = bool(chosen[2].any() and rejected[2].any())
        yield conv_id, part, n_shared, prompt, prompt_ids, *chosen, *rejected, usable

    pairs = parts.select("conv_id", "part", "shared", "chosen", "rejected")
    return flat_map(
        pairs, format_pair, f"{get_column_ddl(pairs, 'conv_id')}, {_EXAMPLE_SCHEMA}"
    )


def _message_struct(role: Column, text: Column) -> Column:
    return struct(to_utf8_bytes(role).alias("role"), to_utf8_bytes(text).alias("text"))


def _count_shared_turns() -> Column:
    """Return the length of the longest common prefix of the ``chosen`` and ``rejected`` arrays."""
    matches = zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _prepare_turns(
    conversations: DataFrame, is_chosen: bool, turns_per_part: int
) -> DataFrame:
    turn_number = col("turn").cast("bigint")
    message = _message_struct(col("role"), col("text"))
    return conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(greatest(turn_number, lit(0)) / turns_per_part).alias("part"),
        lit(is_chosen).alias("is_chosen"),
        struct(turn_number.alias("number"), message.alias("message")).alias("turn"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' messages per part and add their common prefix length as ``shared``."""

    def collect_messages(is_chosen: bool) -> Column:
        side_turn = when(col("is_chosen") == is_chosen, col("turn"))
        return sort_array(array_distinct(collect_set(side_turn)))["message"]

    parts = turns.groupBy("conv_id", "part").agg(
        collect_messages(True).alias("chosen"),
        collect_messages(False).alias("rejected"),
    )
    return parts.withColumn("shared", _count_shared_turns())


def _find_divergent_parts(turns: DataFrame) -> DataFrame:
    """Find the first part where the two sides differ, for pairs that extend beyond part 0."""
    multipart_ids = save(turns.filter(col("part") > 0).select("conv_id").distinct())
    parts = _align_turns(
        lookup(turns, multipart_ids, ["conv_id"], "left_semi", spread_by=["part"])
    )
    is_divergent = col("shared") < greatest(size("chosen"), size("rejected"))
    return save(
        parts.filter(is_divergent).groupBy("conv_id").agg(F.min("part").alias("fork"))
    )
