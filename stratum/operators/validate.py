"""Declarative row validation: named rules become a sorted array of failure reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the rules whose condition is true (NULL counts as passing)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))
