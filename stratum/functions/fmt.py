"""Number formatting for report sentences, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Integer with comma thousands separators, e.g. 12,345."""
    return F.format_number(c.cast("double"), 0)


def fixed(c: Column, decimals: int) -> Column:
    """Fixed decimals without separators, rounding half-even on the binary value."""
    return F.regexp_replace(F.format_number(c.cast("double"), decimals), ",", "")
