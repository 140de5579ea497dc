"""Number parsing, range rules, dates from epoch milliseconds and decimal storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import strip_text

# A signed decimal with an optional exponent, ASCII digits only.  Spark's own double cast
# also accepts forms such as "1d" or "0x1p3", so the text is checked first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_OR_INFINITY_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
UNSIGNED_PATTERN = r"^[0-9]+$"

# Drill dates are kept for years 1800 to 2030: [1800-01-01, 2031-01-01) in epoch ms, UTC.
EPOCH_MS_MIN = -5364662400000
EPOCH_MS_END = 1924992000000
MS_PER_DAY = 86400000


def parse_number(text: Column, allow_infinity: bool = False) -> Column:
    """Double from text that is a signed decimal (optionally infinity); NULL for junk and NaN."""
    pattern = DECIMAL_OR_INFINITY_PATTERN if allow_infinity else DECIMAL_PATTERN
    # regexp_extract yields "" for a non-match, which the cast turns into NULL; the input
    # is referenced once so nested rules stay small after inlining.
    value = F.regexp_extract(strip_text(text), pattern, 0).try_cast("double")
    return F.nanvl(value, F.lit(None).cast("double"))


def finite(c: Column) -> Column:
    """The value when it is a finite double, else NULL (NaN is already NULL here)."""
    return F.when(F.abs(c) != F.lit(float("inf")), c)


def truncate_integer(text: Column) -> Column:
    """Integer part (toward zero) of a decimal text, e.g. -3.9 gives -3; NULL for junk."""
    return parse_number(text).try_cast("bigint")


def in_range(c: Column, lo: float, hi: float) -> Column:
    """The value when ``lo <= c <= hi`` (bounds inclusive), else NULL."""
    return F.when(c.between(lo, hi), c)


def epoch_ms_year(ms: Column) -> Column:
    """UTC calendar year of an epoch-millisecond value; NULL outside 1800..2030."""
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    year = F.year(F.date_from_unix_date(days))
    return F.when((ms >= F.lit(EPOCH_MS_MIN)) & (ms < F.lit(EPOCH_MS_END)), year)


def store_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half away from zero into decimal(precision, scale); NULL on overflow."""
    return c.try_cast(f"decimal({precision},{scale})")


def parse_integer(text: Column, pattern: str = INTEGER_PATTERN, type_: str = "bigint") -> Column:
    """Integer from text matching ``pattern``; NULL when it does not parse or overflows."""
    return F.when(text.rlike(pattern), text.try_cast(type_))


def safe_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
