"""Split long texts into chunks to limit memory use.

As Python objects, a text's words take ten times its size, and its tokenizer output over a hundred
times. Processing one chunk at a time keeps a task's memory use close to the size of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import AnyStr

STRETCH_LENGTH = 1 << 14

_WORD_END = r"(?<=\S)[\t-\r ]"
_WORD_ENDS = {str: re.compile(_WORD_END), bytes: re.compile(_WORD_END.encode())}


def stretches(text: AnyStr) -> Iterator[AnyStr]:
    """Yield the whole text in one or more chunks, split where ASCII whitespace follows a word."""
    word_end_pattern = _WORD_ENDS[type(text)]
    start = 0
    while boundary := word_end_pattern.search(text, start + STRETCH_LENGTH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
