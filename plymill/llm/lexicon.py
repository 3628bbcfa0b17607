"""Match a weighted lexicon with an Aho-Corasick automaton, after normalising the text to undo obfuscation."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Map Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPHS = {
    **str.maketrans(
        "АВЕЅІЈКМНОРСТУХавеѕіјкмнорстухԁԛԝ", "ABESIJKMHOPCTYXabesijkmhopctyxdqw"
    ),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχ", "ABEZHIKMNOPTYXabeikvoptux"),
}
# Map leetspeak digits and symbols to the letters they replace.
_LEET_TRANSLATION = str.maketrans("0134578@$!", "oieastbasi")

_GREEK_OR_CYRILLIC = re.compile(r"[\U00000370-\U0000052F]")
# Soft hyphens, combining accents and zero-width characters, which can invisibly split a word.
_INVISIBLE_CHARACTERS = re.compile(
    r"[\xAD\U00000300-\U0000036F\U0000200B-\U0000200F\U00002060\U0000FEFF]"
)
_LEET_SEQUENCE = re.compile(r"[0-9@$!][0-9@$!]*")
_WORD = re.compile(r"[^\W_]+")

# Word count at which the length normalisation factor is 1. Longer texts need more matches for the same score.
PIVOT_WORDS = 200


def normalise_words(text: str) -> list[str]:
    """Split text into case-folded words, converting homoglyphs and leetspeak to Latin letters."""
    text = _INVISIBLE_CHARACTERS.sub("", unicodedata.normalize("NFKC", text))
    if _GREEK_OR_CYRILLIC.search(text):
        text = text.translate(_HOMOGLYPHS)
    return _WORD.findall(_LEET_SEQUENCE.sub(_decode_leet, text).casefold())


def _decode_leet(run: re.Match[str]) -> str:
    """Decode leetspeak only next to a letter, so standalone numbers are preserved. Strip symbols that end a word."""
    after_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    before_letter = run.string[run.end() : run.end() + 1].isalpha()
    if after_letter and before_letter:
        return run[0].translate(_LEET_TRANSLATION)
    if after_letter:
        return run[0].rstrip("@$!").translate(_LEET_TRANSLATION)
    return run[0].lstrip("!").translate(_LEET_TRANSLATION) if before_letter else run[0]


@dataclass
class Lexicon:
    """Terms with non-negative weights, and an allowlist of phrases in which they are ignored.

    Attributes:
        weights: Weight per word or phrase. Terms match whole words; a trailing ``*`` makes it a prefix match.
        exceptions: Allowlisted phrases. Matches contained in these phrases are ignored.
        base: Baseline weight, applied even when no terms match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    base: float = 0.0

    def evidence(self, text: str) -> dict[str, float]:
        """Return the square root of the length-normalised count of each term found in the text."""
        if not len(self._automaton):
            return {}
        words = normalise_words(text)
        matches, allowlisted_positions = [], set()
        for end, entries in self._automaton.iter(f" {' '.join(words)} "):
            for length, term in entries:
                span = range(end - length + 1, end + 1)
                if term is None:
                    allowlisted_positions.update(span)
                else:
                    matches.append((term, span))
        counts = Counter(
            term for term, span in matches if not allowlisted_positions.issuperset(span)
        )
        return {
            term: math.sqrt(n * 2 * PIVOT_WORDS / (PIVOT_WORDS + len(words)))
            for term, n in counts.items()
        }

    def score(self, evidence: Mapping[str, float]) -> float:
        """Return the probability, from 0 to 1, that at least one matched term is used in a toxic way."""
        return 1 - math.exp(
            -self.base
            - sum(self.weights[term] * value for term, value in evidence.items())
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := normalise_words(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                # "1" is normalised to "i" but can also mean "l", so index both spellings.
                for spelling in {pattern, pattern.replace("l", "i")}:
                    automaton.add_word(
                        spelling, [*automaton.get(spelling, []), (len(spelling), term)]
                    )
        automaton.make_automaton()
        return automaton
