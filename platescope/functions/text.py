"""Text helpers for sample names and cell texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters Python's str.strip removes), written
# with \x{...} escapes so the same class works in Java and RE2 regexes.
SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_SPACE = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break space included."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return c.isNull() | (strip_space(c) == F.lit(""))


def matches_ignoring_case_and_space(c: Column, word: str) -> Column:
    """True when ``c`` equals ``word`` after trimming white space and case folding.

    Lower-casing is used as the fold: for words of plain ASCII letters it
    gives the same answer as full Unicode case folding, because no other
    character folds onto an ASCII letter there, while look-alike letters
    such as a dotless i stay different.
    """
    return F.lower(strip_space(c)) == F.lit(word.lower())
