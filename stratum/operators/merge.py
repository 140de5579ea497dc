"""Upserts of a batch into a keyed table.

A matched row takes every source column (NULLs included) but keeps its stored surrogate id;
an unmatched source row gets a fresh id above every stored one; stored rows without a match
pass through untouched.  Nothing is deleted.  The result is written as a new snapshot by the
caller, so the plan never reads and overwrites the same files.

The stored table is usually far larger than a batch, so neither merge joins it whole with
the batch: untouched rows are the stored rows anti-joined with the batch keys, and only
stored rows whose key is in the batch take part in the merge.  Both joins have the batch
keys on the build side, which the planner broadcasts when their measured size is small
(otherwise they are sort-merge joins), so the stored table is streamed, not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    id_col: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``source`` (unique per key) into ``target`` on ``keys``; return the merged table.

    ``columns`` fixes the output order (default: the target's).  ``id_col`` names a surrogate
    id kept from the target; new rows get ``max(id) + 1 + monotonically_increasing_id()``,
    unique and unused by any stored row.
    """
    keys = list(keys)
    columns = list(columns or target.columns)
    data_cols = [c for c in columns if c not in keys and c != id_col]
    src = source.select(*keys, *data_cols)
    src_keys = src.select(*keys)
    untouched = target.join(src_keys, keys, "left_anti").select(*columns)
    if id_col is None:
        return untouched.unionByName(src.select(*columns))
    stored_ids = target.select(*keys, id_col).join(src_keys, keys, "left_semi")
    base = target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    fresh = F.col("_base") + F.lit(1) + F.monotonically_increasing_id()
    incoming = (
        src.join(stored_ids, keys, "left")
        .crossJoin(F.broadcast(base))
        .withColumn(id_col, F.coalesce(F.col(id_col), fresh))
        .select(*columns)
    )
    return untouched.unionByName(incoming)


def newer_wins(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Merge keeping, per key, whichever row has the greater ``order_cols`` tuple.

    Used for streams and incremental loads: a late row never replaces a newer stored one,
    and re-applying the same batch changes nothing.  Only stored rows whose key occurs in
    the batch are aggregated with it; the rest pass through.
    """
    keys = list(keys)
    cols = list(source.columns)
    stored = target.select(*cols)
    src_keys = source.select(*keys).distinct()
    untouched = stored.join(src_keys, keys, "left_anti")
    competing = stored.join(src_keys, keys, "left_semi").unionByName(source)
    payload = [c for c in cols if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    picked = competing.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    winners = picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*cols)
    return untouched.unionByName(winners)
