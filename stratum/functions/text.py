"""String cleaning as native column expressions (no Python on the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space, including the ASCII separators U+001C..U+001F that
# Python's str.split() also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# The same white space as characters, for trimming without a regular expression:
# tab, newline, vertical tab, form feed, carriage return, U+001C..U+001F, space, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Texts that mean "no value", compared case-insensitively after cleaning.
MISSING_MARKERS = ("none", "null", "n/a", "na")


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only drops spaces)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column) -> Column:
    """Strip the text; an empty result becomes NULL."""
    return F.nullif(strip_text(c), F.lit(""))


def unless_blank(c: Column) -> Column:
    """The text as it is; NULL when it holds nothing but white space."""
    return F.when(strip_text(c) != "", c)


MISSING_PATTERN = "(?i)^(" + "|".join(MISSING_MARKERS) + ")?$"


def clean_text(c: Column) -> Column:
    """Collapse white-space runs to one space and trim; NULL when empty or a missing marker.

    Written so the input is referenced once: the optimizer may inline it, and a column
    used several times by each layer would grow the plan geometrically.
    """
    t = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    return F.nullif(F.regexp_replace(t, MISSING_PATTERN, ""), F.lit(""))


def cut(c: Column, n: int) -> Column:
    """First ``n`` characters (code points), then trimmed of spaces."""
    return F.trim(F.substring(c, 1, n))


def default(c: Column, value) -> Column:
    return F.coalesce(c, F.lit(value))
