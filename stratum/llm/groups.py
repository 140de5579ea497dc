"""Comparing the members of groups inside tasks, with as many result rows as members instead of pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = 4096


def deal_blocks(rows: DataFrame, members: Column, size: int) -> DataFrame:
    """``rows`` once per pair of blocks (``low``, ``high``) that their ``node`` takes part in.

    A group of up to ``size`` members is one block; of larger ones any two members meet in
    some pair of blocks, which has at most about twice ``size`` rows.
    """
    rows = rows.withColumn("_blocks", F.ceil(members / size).cast("int"))
    rows = rows.withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return rows.withColumns({"low": F.least("_own", "_other"), "high": F.greatest("_own", "_other")}).drop("_blocks", "_own", "_other")


def stream_groups(rows: DataFrame, group: list[str], order: str, handle: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Links ``a, b`` that ``handle`` finds in whole groups; it gets rows and where groups begin and end.

    Binary columns get 64-bit offsets, so a group of any size is one batch.
    """
    rows = rows.repartition(*group).sortWithinPartitions(*group, order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            wide = pa.schema([pa.field(f.name, pa.large_binary()) if pa.types.is_binary(f.type) else f for f in batch.schema])
            batch = batch.cast(wide)
            table = batch if rest is None else joined([rest, batch])
            starts = _starts(table, group)
            yield handle(table.slice(0, starts[-1]), starts)
            rest = table.slice(starts[-1])
        if rest is not None:
            yield handle(rest, np.array([0, len(rest)]))

    return rows.mapInArrow(run, "a long, b long")


def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows of ``batches`` in one; an error if their columns can't hold them."""
    (whole,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return whole


def _starts(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    changed = np.zeros(len(batch), dtype=bool)
    changed[:1] = True
    for name in columns:
        x = batch[name].to_numpy()
        changed[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(changed) if len(batch) else np.zeros(1, np.int64)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (numbers of earlier members) after also linking ``a`` with ``b``; linked members share one."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def stars(node: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Each member of a linked group with the group's least node."""
    least = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, node)
    linked = np.bincount(labels, minlength=len(node))[labels] > 1
    return pa.RecordBatch.from_arrays([pa.array(least[labels][linked]), pa.array(node[linked])], names=["a", "b"])


def link_sets(percent: int) -> Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]:
    """A handler that links members whose ``shingles`` overlap by ``percent`` or more, compared in full."""

    def handle(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
        labels = np.arange(len(batch))
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch["shingles"].slice(begin, end - begin)]
            shared = shared_counts(sets)
            size = np.array([len(s) for s in sets])
            union = size[:, None] + size[None] - shared
            a, b = np.nonzero(np.triu(100 * shared >= percent * union, 1))
            labels = join_labels(labels, begin + a, begin + b)
        return stars(batch["node"].to_numpy(), labels)

    return handle


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of membership tables of bounded width."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, uses = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]), return_inverse=True, return_counts=True)
    common = uses[value] > 1
    owner, value = owner[common], np.unique(value[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    for low in range(0, int(value.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(value, [low, low + COLUMNS]))
        table = np.zeros((len(sets), min(COLUMNS, int(value[-1]) + 1 - low)), np.float32)
        table[owner[part], value[part] - low] = 1
        shared += (table @ table.T).astype(np.int64)
    return shared
