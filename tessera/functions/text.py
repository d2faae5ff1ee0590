"""Tokenisers for prose, as native column expressions.

Two word definitions are supported:

- Unicode words: lower-cased text split at every run of characters that are not Unicode
  letters, Unicode numbers (any N category, superscripts included) or underscore.
- ASCII words: case kept, split at every run of characters other than A-Z, a-z, 0-9 and
  underscore, so accented and non-Latin letters break words apart.

Every piece counts as a token, including the empty piece left by an empty line or by a
separator at either end of a line; an empty line yields exactly one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator runs for the two word definitions (Java regular expressions).
UNICODE_SEPARATORS = r"[^\p{L}\p{N}_]+"
ASCII_SEPARATORS = r"[^A-Za-z0-9_]+"


def fold_case(text: Column) -> Column:
    """Lower-case character by character, independent of locale and context.

    Spark's ``lower`` applies full case mapping, which lower-cases a capital sigma to the
    final form at the end of a word and expands the dotted capital I to two characters.
    Mapping those two letters to their simple lower-case forms first makes the result the
    per-character (simple) mapping.
    """
    return F.lower(F.translate(text, "Σİ", "σi"))


def split_tokens(text: Column, separators: str) -> Column:
    """All pieces of ``text`` between separator runs, empty pieces kept."""
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(F.split(text, separators, -1))


def unicode_tokens(text: Column) -> Column:
    """Case-folded Unicode word pieces of one line."""
    return split_tokens(fold_case(text), UNICODE_SEPARATORS)


def ascii_tokens(text: Column) -> Column:
    """Case-kept ASCII word pieces of one line."""
    return split_tokens(text, ASCII_SEPARATORS)


def non_empty(tokens: Column) -> Column:
    """The tokens of an array without the empty ones."""
    return F.array_remove(tokens, "")
