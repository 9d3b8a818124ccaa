"""Match a weighted lexicon against normalized, deobfuscated text using Aho-Corasick."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick

# Common English insults and threats by weight, and benign phrases that contain some of them.
_ABUSIVE_TERMS_BY_WEIGHT = {
    1.0: "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, go to hell, idiot*, imbecile*, "
    "kill yourself, moron*, piece of shit, scum, scumbag*",
    0.7: "dumb, jerk, loser, losers, pathetic, shit, shut up, stupid, worthless",
    0.4: "clown, disgusting, freak, garbage, trash, ugly, useless",
}
_BENIGN_PHRASES = (
    "bastard sword, clown fish, dumb luck, dumb waiter, freak accident, garbage can, "
    "garbage collection, garbage collector, jerk chicken, knee jerk, pathetic fallacy, pond scum, "
    "soap scum, trash bag, trash bin, trash can, ugly duckling"
)
DEFAULT_ABUSIVE_TERMS = {
    term: weight
    for weight, terms in _ABUSIVE_TERMS_BY_WEIGHT.items()
    for term in terms.split(", ")
}
DEFAULT_EXCEPTIONS = tuple(_BENIGN_PHRASES.split(", "))

# Cyrillic, Greek and other homoglyphs of Latin letters. Because "1" can stand for either "i" or
# "l", both letters are normalized to "i".
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сСϲς",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙıӏlL",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_LEET_DIGIT_TABLE = str.maketrans("0134578", "oieastb")
_LEET_SYMBOL_TABLE = _LEET_DIGIT_TABLE | str.maketrans("@$!", "asi")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")

# Smooth the score by adding _PRIOR_WORDS to the word count, so one hit cannot dominate a short
# text. Cap each term at two hits plus one per _WORDS_PER_REPEAT words, so repeating a single term
# cannot dominate the score either.
_PRIOR_WORDS = 100
_WORDS_PER_REPEAT = 200


class _NormalizationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> int | None:
        character = chr(code)
        category = unicodedata.category(character)
        normalized = character.lower()[0] if category[0] in "LNM" else " "
        self[code] = None if category == "Cf" else ord(normalized)
        return self[code]


_NORMALIZATION_TABLE = _NormalizationTable(
    {
        ord(glyph): ord(latin)
        for latin, glyphs in _HOMOGLYPHS.items()
        for glyph in glyphs
    }
)


def normalize_words(text: str) -> list[str]:
    """Tokenize ``text`` into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Applies NFKC normalization and removes invisible characters. Accents and numbers are preserved.
    """
    decoded = _LEET_PATTERN.sub(_decode_leetspeak, unicodedata.normalize("NFKC", text))
    return decoded.translate(_NORMALIZATION_TABLE).split()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter, and symbols before a letter unless they are punctuation."""
    prev_char = run.string[max(run.start() - 1, 0) : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    if next_char.isalpha() and not (
        run[0].endswith("!") and prev_char.islower() and next_char.isupper()
    ):
        return run[0].translate(_LEET_SYMBOL_TABLE)
    return run[0].translate(_LEET_DIGIT_TABLE) if prev_char.isalpha() else run[0]


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (ending in ``*``), with an allowlist of benign phrases."""

    weights: Mapping[str, float] = field(default_factory=DEFAULT_ABUSIVE_TERMS.copy)
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS

    def match(self, text: str) -> tuple[float, list[str]]:
        """Return the smoothed hit weight per word of ``text`` and the sorted matched terms.

        If several terms start at the same word, only the highest-weighted one counts.
        """
        words = normalize_words(text)
        best_hits: dict[int, tuple[float, str]] = {}
        allowlisted_offsets: set[int] = set()
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        for end, (length, hit) in matches:
            start = end - length + 1
            if hit is None:
                allowlisted_offsets.update(range(start, end))
            else:
                best_hits[start] = max(hit, best_hits.get(start, hit))
        hit_counts = Counter(
            hit for start, hit in best_hits.items() if start not in allowlisted_offsets
        )
        max_count = 2 + len(words) / _WORDS_PER_REPEAT
        total_weight = sum(
            weight * min(count, max_count) for (weight, _), count in hit_counts.items()
        )
        return total_weight / (len(words) + _PRIOR_WORDS), sorted(
            term for _, term in hit_counts
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        sorted_terms = sorted((weight, term) for term, weight in self.weights.items())
        entries = [(hit[1], hit) for hit in sorted_terms] + [
            (phrase, None) for phrase in self.exceptions
        ]
        for term, hit in entries:
            if words := normalize_words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                automaton.add_word(pattern, (len(pattern), hit))
        automaton.make_automaton()
        return automaton
