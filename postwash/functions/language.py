"""Deterministic language identification by stop-word vote.

Each text votes for the languages whose stop words it uses: the language with
the most distinct stop words found wins, ties go to the feeds' main languages,
then to the lowest code.  Text in another script than Latin has the script's
most common language.  Latin text without a stop word falls back to characters
that only one language writes (for example 'ñ' or 'ß'), then to English if it is
short; longer text has no language then, nor has text without a letter.  The
verdict depends on the text alone.

The vote runs as an Arrow-batched pandas UDF: per row it is one tokenization
and a few set intersections.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO 639-1 codes of the stop-word lists Spark ships, by list name.
SPARK_STOP_WORD_LISTS = {
    "da": "danish", "de": "german", "en": "english", "es": "spanish", "fi": "finnish",
    "fr": "french", "hu": "hungarian", "it": "italian", "nl": "dutch", "no": "norwegian",
    "pt": "portuguese", "ru": "russian", "sv": "swedish", "tr": "turkish",
}

#: Languages detected by default: those with a stop-word list in Latin script.
DEFAULT_LANGUAGES = ("da", "de", "en", "es", "fi", "fr", "hu", "it", "nl", "no", "pt", "sv", "tr")
#: Languages that win a tie.
MAIN_LANGUAGES = ("de", "en", "es", "fr", "pt")
#: Words up to which a text without any stop word counts as the fallback language.
SHORT = 6

#: Scripts other than Latin: their most common language and their letters.
SCRIPTS = {
    "ar": "\u0600-\u06ff\u0750-\u077f", "el": "\u0370-\u03ff", "he": "\u0590-\u05ff",
    "hi": "\u0900-\u097f", "ja": "\u3040-\u30ff", "ko": "\uac00-\ud7af", "ru": "\u0400-\u052f",
    "th": "\u0e00-\u0e7f", "zh": "\u3400-\u9fff",
}
_SCRIPTS = [(code, re.compile(f"[{letters}]")) for code, letters in SCRIPTS.items()]

#: Characters that, among the default languages, only one language writes.
#: Used only when a text has no stop word at all.
DISTINCTIVE_CHARACTERS = {
    "de": "äöüß",
    "es": "ñ¿¡",
    "fr": "èëîïœùûÿ",
    "pt": "ãõ",
}

#: Letters that no default language writes.  Where one word in ten has one, the text is in another
#: language, though it may share short words with a known one.
FOREIGN_CHARACTERS = "ąćęłńśźżčďěňřšťůžľĺŕđțșāēīūģķļņėįųō"
_FOREIGN = re.compile(rf"\w*[{FOREIGN_CHARACTERS}]\w*")

#: Python form of the tokenizer in ``postwash.functions.text`` (letters, digits, '_').
_TOKEN = re.compile(r"[^\W]+")


@lru_cache(maxsize=None)
def stop_words(code: str) -> tuple[str, ...]:
    """Spark's default stop words for one language, lower-cased and sorted."""
    words = StopWordsRemover.loadDefaultStopWords(SPARK_STOP_WORD_LISTS[code])
    return tuple(sorted({w.lower() for w in words}))


def language_voter(languages: tuple[str, ...] = DEFAULT_LANGUAGES, fallback: str | None = "en"):
    """A plain Python function text -> code implementing the vote (for one row)."""
    codes = sorted(languages)
    codes.sort(key=lambda c: c not in MAIN_LANGUAGES)
    lists = [(c, frozenset(stop_words(c))) for c in codes]
    distinctive = [(c, frozenset(DISTINCTIVE_CHARACTERS[c])) for c in codes
                   if c in DISTINCTIVE_CHARACTERS]

    def vote(text: str | None) -> str | None:
        if text is None or not any(ch.isalpha() for ch in text):
            return None
        lowered = text.lower()
        if not lowered.isascii():
            letters = sum(map(str.isalpha, lowered))
            count, script = max((len(found.findall(lowered)), code) for code, found in _SCRIPTS)
            if 2 * count > letters:
                return script
            if 10 * len(_FOREIGN.findall(lowered)) >= len(_TOKEN.findall(lowered)):
                return None
        found = set(_TOKEN.findall(lowered))
        best, winner = 0, None
        for code, words in lists:
            n = len(found & words) if found else 0
            if n > best:
                best, winner = n, code
        if winner is not None:
            return winner
        for ch in lowered:
            for code, chars in distinctive:
                if ch in chars:
                    return code
        return fallback if len(found) <= SHORT else None

    return vote


@lru_cache(maxsize=None)
def _language_udf(languages: tuple[str, ...], fallback: str | None):
    vote = language_voter(languages, fallback)

    @F.pandas_udf("string")
    def detect(texts: pd.Series) -> pd.Series:
        return pd.Series([vote(t) for t in texts], dtype=object)

    return detect


def detect_language(text: Column | str, languages: tuple[str, ...] = DEFAULT_LANGUAGES,
                    fallback: str | None = "en") -> Column:
    """Lower-case ISO 639-1 code of the language a text is written in.

    Null when the text is null or has no letter.  Equal texts always get equal
    codes.
    """
    t = F.col(text) if isinstance(text, str) else text
    return _language_udf(tuple(sorted(languages)), fallback)(t)


def is_english(text: Column | str, languages: tuple[str, ...] = DEFAULT_LANGUAGES) -> Column:
    """True when the text is English; false for null, empty or letterless text."""
    return detect_language(text, languages).eqNullSafe(F.lit("en"))
