"""Text normalization for matching that ignores case, accents and punctuation."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, islice

import numpy as np

from lexharvest.llm.stretches import stretches

# Unicode character name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI")


class LazyTranslationTable(dict):
    """A ``str.translate`` table that applies ``rule`` on first lookup and caches the result."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self.rule = rule

    def __missing__(self, code_point: int) -> str:
        self[code_point] = translated = self.rule(chr(code_point))
        return translated


class NormalizedText:
    """A text's normalized words, indexed from 0 and stored in ``line`` via ``join_and_pad``."""

    def __init__(self, text: str, translation_table: LazyTranslationTable):
        self._text = text
        self._folding = translation_table
        # Per chunk: its character offset, word offset and normalized text.
        self._starts = [0]
        self._first_words = [0]
        self._lines = []
        for chunk in stretches(text):
            words = chunk.translate(translation_table).split()
            self._starts.append(self._starts[-1] + len(chunk))
            self._first_words.append(self._first_words[-1] + len(words))
            self._lines.append(" ".join(words))
        self.line = join_and_pad(self._lines)
        self._located: dict[int, np.ndarray] = {}

    def words(self, start: int, end: int) -> Iterator[str]:
        """Iterate over the words in ``[start, end)``, stopping early at the end of the text."""
        low = self._stretch_of(start)
        high = bisect_left(self._first_words, end)
        words = chain.from_iterable(map(str.split, self._lines[low:high]))
        return islice(
            words, start - self._first_words[low], end - self._first_words[low]
        )

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Map the word range ``[start, end)`` to character offsets in the original text."""
        return int(self._place(start)[0]), int(self._place(end - 1)[1])

    def _stretch_of(self, word_index: int) -> int:
        return bisect_right(self._first_words, word_index) - 1

    def _place(self, word_index: int) -> np.ndarray:
        chunk_index = self._stretch_of(word_index)
        if chunk_index not in self._located:
            self._located[chunk_index] = self._locate_words(
                *self._starts[chunk_index : chunk_index + 2]
            )
        return self._located[chunk_index][word_index - self._first_words[chunk_index]]

    def _locate_words(self, low: int, high: int) -> np.ndarray:
        """Return the original span of each normalized word in character range ``[low, high)``."""
        normalized = [
            self._folding[ord(character)] for character in self._text[low:high]
        ]
        cumulative_lengths = np.fromiter(accumulate(map(len, normalized)), np.int64)
        starts, ends = np.array(
            [word.span() for word in re.finditer("[^ ]+", "".join(normalized))]
        ).T
        offsets = (
            cumulative_lengths.searchsorted(starts, "right"),
            cumulative_lengths.searchsorted(ends) + 1,
        )
        return low + np.column_stack(offsets)


def join_and_pad(words: Iterable[str]) -> str:
    """Join non-empty words or phrases with spaces, adding a leading and a trailing space."""
    return " ".join(["", *filter(None, words), ""])


def plain(character: str) -> str:
    """Case-fold letters and digits, strip accents and map other visible characters to a space.

    Invisible characters are removed. In scripts without spaces, each letter becomes its own word.
    """
    return "".join(
        map(_normalize_char, unicodedata.normalize("NFKD", character).casefold())
    )


def _normalize_char(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    if category == "Lo" and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    ):
        return f" {character} "
    return character if category[0] in "LNM" else " "
