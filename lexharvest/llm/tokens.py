"""Encode texts as token ids using a tokenizer file in the ``tokenizers`` library format."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lexharvest.llm.stretches import stretches

ID_TYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pattern the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Encodes texts on executors. The tokenizer file is broadcast, so only the driver needs it.

    A plain byte-level BPE runs on ``tiktoken``, which produces the same ids several times faster.
    Its tokens never span a word and the following space, so long texts are encoded in chunks.

    Args:
        path: the tokenizer file; defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
        special_as_text: whether special token strings in the input are encoded as ordinary text
            rather than as special tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        special_as_text: bool = False,
    ):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        added_tokens = config["added_tokens"]
        self.added_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special_as_text = special_as_text
        self._reserved = [
            t["content"] for t in added_tokens if not (special_as_text and t["special"])
        ]
        self._source = spark.sparkContext.broadcast(source)
        self._byte_pairs = spark.sparkContext.broadcast(_to_tiktoken_encoding(config))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text, without adding special tokens."""
        if self._byte_pairs.value is None:
            return self._encode_at_once(text)
        return np.concatenate(
            [self._encode_at_once(chunk) for chunk in stretches(text)]
        )

    def _encode_at_once(self, text: str) -> np.ndarray:
        encoding = self._byte_pairs.value
        if encoding is not None and not any(token in text for token in self._reserved):
            try:
                return encoding.encode_to_numpy(text, disallowed_special=()).astype(
                    ID_TYPE, copy=False
                )
            except ValueError:
                pass  # tiktoken's regex engine fails on a run of about a million characters.
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source.value)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _consumes_whitespace(added_token: dict) -> bool:
    return added_token["rstrip"] or any(map(str.isspace, added_token["content"]))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(map(_consumes_whitespace, config["added_tokens"]))
    ):
        return None
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + idx): byte for idx, byte in enumerate(unprintable)}
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [vocabulary[token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= vocabulary.keys():
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte_pairs",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
