"""Toxicity scoring with a weighted lexicon that is robust to obfuscated spelling.

Texts and terms are normalized the same way, and one Aho-Corasick automaton matches all terms and
exception phrases in a single pass. A text's score increases with its matched term weight per word.
The lexicon can be written by hand or generated by ``lexicon_learning``.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log1p

from lexharvest.llm.folding import LazyTranslationTable, plain, join_and_pad
from lexharvest.llm.frames import map_text_bytes, unpack_row, pack_row
from lexharvest.llm.stretches import stretches

# Harmless phrases that contain a word which is also an insult.
EXCEPTIONS = (
    "class clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Maps Cyrillic, Greek and other letters to their Latin look-alikes.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw", strict=True)),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw", strict=True)),
    **dict(zip("ΗΝΥıłøɡ", "hnyilog", strict=True)),
}

# Leetspeak substitutions. A 1 may mean i or l, so both letters normalize to i.
SUBSTITUTIONS = dict(zip("01345789@$!l", "oieastbgasii", strict=True))

# Added to the word count as smoothing, so one match cannot give a very short text an extreme score.
_LENGTH_PRIOR = 50

_NOT_LETTERS = re.compile(
    r"""[0-9@$!] (?: (?<=[@$!]) (?![@$]?\w)       # a symbol that no letter or digit follows
                   | (?<=!) (?<!\w!)              # an exclamation mark that opens a word
                   | (?<=\d) (?<!\w\d) \d*+(?!\w) # a number
                 )""",
    re.VERBOSE,
)


def _deobfuscate_char(char: str) -> str:
    if char in SUBSTITUTIONS:
        return SUBSTITUTIONS[char]
    letters = (HOMOGLYPHS.get(c, c) for c in plain(HOMOGLYPHS.get(char, char)))
    return "".join(SUBSTITUTIONS.get(letter, letter) for letter in letters)


def _deobfuscate_char_keep_accents(char: str) -> str:
    letter = char.lower()
    unaccented = _deobfuscate_char(char)
    has_accent = letter.isalpha() and unicodedata.normalize("NFD", letter) != letter
    return letter if has_accent and len(letter) == len(unaccented) else unaccented


_BARE = LazyTranslationTable(_deobfuscate_char)
_ACCENTED = LazyTranslationTable(_deobfuscate_char_keep_accents)


def to_normalized_words(text: str, accents: bool = False) -> list[str]:
    """Split text into words, normalizing case, homoglyphs and leetspeak.

    Word lengths are the same whether or not ``accents`` are kept.
    """
    cleaned = _NOT_LETTERS.sub(" ", unicodedata.normalize("NFC", text))
    return cleaned.translate(_ACCENTED if accents else _BARE).split()


def strip_accents(normalized_text: str) -> str:
    """Remove the accents from text that was normalized with ``accents=True``."""
    return normalized_text.translate(_BARE)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and the coefficients that map density to a score.

    A term is a word or phrase with a positive weight. It matches whole words, or word prefixes if
    it ends in ``*``. Accents can either obfuscate a word or change its meaning, so matching is
    accent-sensitive only for terms that contain accents. If several terms start at the same word,
    only the highest-weighted one counts. Matches inside an exception phrase are ignored. With
    ``density`` as the weight per thousand words, the score is the logistic function of
    ``intercept + slope * ln(1 + density)``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 2.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each full ``text``, adding ``score`` (0 to 1), ``density``, ``n_hits`` and ``terms``.

    Uses only the text and needs no shuffle. Null and empty texts score the same as texts with no
    matches. All rows, including duplicates, and all other columns are preserved, except that the
    added columns overwrite any with the same name. Empty input returns an empty DataFrame.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
        (dict(lexicon.terms), lexicon.exceptions)
    )
    match_stats = map_text_bytes(
        _LexiconMatcher(lexicon_broadcast).match,
        "density double, n_hits bigint, terms array<string>",
    )
    logit = lexicon.intercept + lexicon.slope * log1p("found.density")
    return unpack_row(
        docs.select(pack_row(), match_stats.alias("found")),
        score=1 / (1 + exp(-logit)),
        **{name: col("found")[name] for name in ("density", "n_hits", "terms")},
    )


def _to_normalized_line(text: str, accents: bool = False) -> str:
    return join_and_pad(
        " ".join(to_normalized_words(chunk, accents)) for chunk in stretches(text)
    )


class _LexiconMatcher:
    """Matches texts against a broadcast ``(terms, exceptions)`` pair."""

    def __init__(self, entries: Broadcast):
        self.entries = entries

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each unaccented key to its ``(accented key, weight, term)`` entries.

        The term is empty for exception phrases.
        """
        terms, exceptions = self.entries.value
        term_entries = [(term, weight, term) for term, weight in terms.items()]
        automaton = ahocorasick.Automaton()
        variants_by_key = defaultdict(list)
        for phrase, weight, term in term_entries + [
            (phrase, 0.0, "") for phrase in exceptions
        ]:
            if words := to_normalized_words(phrase, accents=True):
                key = join_and_pad(words)[: -1 if phrase.endswith("*") else None]
                variants_by_key[strip_accents(key)].append((key, weight, term))
        for unaccented_key, variants in variants_by_key.items():
            automaton.add_word(unaccented_key, (unaccented_key, variants))
        automaton.make_automaton()
        return automaton

    def match(self, data: bytes) -> tuple[float, int, list[str]]:
        text = data.decode("utf-8", "replace")
        line = _to_normalized_line(text)
        get_accented_line = cache(lambda: _to_normalized_line(text, accents=True))
        matches = self.automaton.iter(line) if len(self.automaton) else ()
        # Sort by start position, longest first, so an exception precedes every match it covers.
        spans = sorted(
            (end - len(key), -end, weight, term)
            for end, (unaccented_key, variants) in matches
            for key, weight, term in variants
            if key == unaccented_key or get_accented_line().endswith(key, 0, end + 1)
        )
        hits, exception_end = {}, -1
        for start, negated_end, weight, term in spans:
            if not term:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                hits[start] = max((weight, term), hits.get(start, (0.0, "")))
        word_count = line.count(" ") - 1
        density = (
            1000
            * sum(weight for weight, _ in hits.values())
            / (word_count + _LENGTH_PRIOR)
        )
        return density, len(hits), sorted({term for _, term in hits.values()})
