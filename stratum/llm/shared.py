"""Steps that several jobs share: tables written on the way, and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import new_run_folder

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that nothing before it runs again."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_written(df: DataFrame, other: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``df`` with a written table of few columns.

    Up to ``BROADCAST_ROWS`` rows it is broadcast, which leaves wide texts where they are;
    a larger one is joined by shuffling both sides.  The result is the same.
    """
    small = other.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(other) if small else other, on, how)
