"""White-space handling for free-text fields such as names and occupations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII tab, line feed, vertical tab, form feed, carriage return, the
# next-line control and every space or separator character (category Z).
WHITE_SPACE = r"[\t\n\x0B\f\r\x85\p{Z}]"


def strip_white_space(text: Column) -> Column:
    """``text`` without leading or trailing white space (null stays null)."""
    return F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(text: Column) -> Column:
    """True when ``text`` is empty or only white space; null for a null ``text``."""
    return text.rlike(f"^{WHITE_SPACE}*$")
