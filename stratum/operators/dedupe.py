"""Keeping one row per key, robust to hot keys.

Both operators are aggregations (``min_by`` / ``max_by`` over a struct of the row), so Spark
combines rows map-side before the shuffle: a key holding a third of all rows is reduced
inside each input task instead of landing whole in one reducer, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = "first"
DUPLICATE = "duplicate"
MISSING_KEY = "missing_key"


def _pick(df: DataFrame, keys: Sequence[str], order: Column, pick) -> DataFrame:
    """One row per non-NULL key, chosen by ``pick`` (``min_by``/``max_by``) on ``order``.

    Rows with a NULL key get a NULL ordering, which the aggregate skips, instead of being
    filtered out first: a filter on a computed key would be pushed into the scan and the
    key's expression evaluated twice per row.  Their group yields no row.
    """
    payload = [c for c in df.columns if c not in keys]
    keyed = None
    for k in keys:
        keyed = F.col(k).isNotNull() if keyed is None else keyed & F.col(k).isNotNull()
    picked = df.groupBy(*keys).agg(pick(F.struct(*payload), F.when(keyed, order)).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The row with the smallest ``order`` for each key (rows with a NULL key are dropped)."""
    return _pick(df, keys, order, F.min_by)


def count_and_first_per_key(df: DataFrame, key: str, order: Column, count: str) -> DataFrame:
    """The first row per key with the number of its rows; rows with a NULL key are one row without values."""
    payload = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*payload), F.when(F.col(key).isNotNull(), order)).alias("_row"), F.count(F.lit(1)).alias(count))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in payload], count)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` for each key (rows with a NULL key are dropped).

    ``order`` may be a struct to break ties on further columns.
    """
    return _pick(df, keys, order, F.max_by)


def tag_first_occurrence(df: DataFrame, key: str, order: str, status: str = "status") -> DataFrame:
    """Tag every row 'first', 'duplicate' or 'missing_key' by its ``key`` and ``order``.

    The first ``order`` per key is a pre-aggregated lookup joined back on the key; rows with a
    NULL key skip the shuffle entirely, and adaptive execution splits a skewed key's join.
    """
    keyed = df.where(F.col(key).isNotNull())
    firsts = keyed.groupBy(key).agg(F.min(order).alias("_first"))
    tagged = keyed.join(firsts, key).select(
        *df.columns,
        F.when(F.col(order) == F.col("_first"), F.lit(FIRST)).otherwise(F.lit(DUPLICATE)).alias(status),
    )
    missing = df.where(F.col(key).isNull()).select(*df.columns, F.lit(MISSING_KEY).alias(status))
    return tagged.unionByName(missing)
