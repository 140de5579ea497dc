"""Looking up raw document fields and resolving alias spellings.

Staged documents keep their attributes as ``array<struct<key, kind, text>>`` in document
order: keys differ only by case across sources (``WELL_ID``/``well_id``), and the value's
kind matters because a number 0 and a string "0" resolve differently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = ("int", "float")


def entry(entries: Column, key: str) -> Column:
    """The first entry whose key equals ``key`` exactly, or NULL."""
    return F.get(F.filter(entries, lambda e: e["key"] == F.lit(key)), 0)


def is_truthy(e: Column) -> Column:
    """A value a Python ``or`` chain would accept: a non-zero number, a non-empty string or true."""
    number = e["text"].try_cast("double")
    return (
        F.when(e["kind"].isin(*NUMBER_KINDS), F.coalesce(~(number == F.lit(0.0)), F.lit(False)))
        .when(e["kind"] == F.lit("string"), F.coalesce(F.length(e["text"]) > 0, F.lit(False)))
        .when(e["kind"] == F.lit("bool"), F.coalesce(e["text"] == F.lit("true"), F.lit(False)))
        .otherwise(F.lit(False))
    )


def first_truthy(values: Sequence[Column]) -> Column:
    """First truthy entry among ``values``; when none is, the last one as it is."""
    result = values[-1]
    for v in reversed(values[:-1]):
        result = F.when(is_truthy(v), v).otherwise(result)
    return result


def first_usable(values: Sequence[Column], read: Callable[[Column], Column]) -> Column:
    """The first of ``values`` that ``read`` makes something of; zero counts, junk is passed over."""
    return F.coalesce(*[read(v["text"]) for v in values])


def geometry_text(geometry: Column, key: str) -> Column:
    """Text of the geometry entry ``key`` (NULL without geometry)."""
    return F.get(F.filter(geometry, lambda e: e["key"] == F.lit(key)), 0)["text"]
