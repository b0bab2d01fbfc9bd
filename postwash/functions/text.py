"""Text rules of the cleaner and the shared tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
#: Any Unicode letter; text without one has no language.
LETTER_PATTERN = r"\p{L}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_newlines(text: Column | str) -> Column:
    """Replace each line feed with one space, one for one.

    Carriage returns, tabs, runs of spaces and case are left alone, so
    'a\\r\\nb' becomes 'a\\r b'.  Null stays null.
    """
    return F.replace(_col(text), F.lit("\n"), F.lit(" "))


def clean_text(text: Column | str, default: str = "No text") -> Column:
    """The cleaner's rules for one body: fill a null, then flatten line feeds."""
    return flatten_newlines(F.coalesce(_col(text), F.lit(default)))


def tokens(text: Column | str) -> Column:
    """Tokens of the lower-cased text, in order, repeats kept; [] for null."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"))


def has_letter(text: Column | str) -> Column:
    """True when the text holds at least one Unicode letter; false for null."""
    return F.coalesce(_col(text).rlike(LETTER_PATTERN), F.lit(False))


def keyword_terms(keyword: Column | str) -> Column:
    """Distinct tokens of a keyword rule; a rule with none matches nothing."""
    return F.array_distinct(tokens(keyword))


def contains_all_terms(text_tokens: Column, terms: Column) -> Column:
    """True when every term occurs among the tokens and there is a term."""
    return (F.size(terms) > 0) & (F.size(F.array_except(terms, text_tokens)) == 0)
