"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Fingerprints within ``distance`` bits are found by pigeonring filtering.  Their 64 bits form a
ring of segments, one more than the distance.  If two fingerprints differ in few enough
bits, some segment starts a chain along which the differences add up to no more than its
proportional share: none in the first segment, at most one in the first two, and so on.  So
fingerprints meet under the values of two neighbouring segments, one bit of the second
being free, and the rest of the chain thins them out before all bits are compared.

Documents with equal fingerprints are one node.  Where fingerprints meet, each one found
leaves the search, so a group of near copies costs a few steps per member and gives one
row per member, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratum.llm.components import connected_components
from stratum.llm.groups import deal_blocks, stream_groups
from stratum.llm.shared import join_written, written
from stratum.llm.words import U64, slices
from stratum.session import read_table

SEED = 42
BITS = 64
STEP = 1 << 15
CROWD = 50_000
COUNTED = 32


def fingerprint(text: str | None, size: int) -> int:
    """Bits set in over half of the hashes of the text's runs of ``size`` words; 0 without words."""
    words = (text or "").encode().lower().split()
    if len(words) > size:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    else:
        shingles = iter([b" ".join(words)] if words else [])
    n = max(len(words) - size + 1, min(len(words), 1))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), U64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, STEP):
        bits = np.unpackbits(hashes[at : at + STEP].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``node``, the fingerprint as a signed number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                found = np.array([fingerprint(t.as_py(), size) for t in part["text"]], U64).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found)], names=["doc_id", "node"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, node long")


def segments(distance: int) -> list[np.ndarray]:
    """Single-bit masks of each segment; there is one segment more than bits may differ."""
    return np.array_split(U64(1) << np.arange(BITS, dtype=U64), distance + 1)


def meeting_keys(node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet, and the number of the fingerprint for each key.

    A key is a segment's number and value and the next one's value.  If these second values
    differ in one bit, one has an odd number of ones: it is also listed under each value one
    bit away, the other under its own only.
    """
    parts, keys, owner = segments(distance), [], []
    everyone = np.arange(len(node))
    for i, own in enumerate(parts):
        following = parts[(i + 1) % len(parts)]
        second = np.bitwise_or.reduce(following)
        value = node & (np.bitwise_or.reduce(own) | second)
        odd = np.bitwise_count(node & second) % 2 == 1
        number = U64(i + 1) * U64(0x9E3779B97F4A7C15)
        keys += [value ^ number, *((value[odd] ^ bit) ^ number for bit in following)]
        owner += [everyone, *repeat(everyone[odd], len(following))]
    return np.concatenate(keys), np.concatenate(owner)


def close(x: np.ndarray, y: np.ndarray | np.uint64, distance: int) -> np.ndarray:
    """Whether fingerprints differ in at most ``distance`` bits: first by a viable chain, then in full."""
    apart = x ^ y
    near = np.zeros(len(apart), bool)
    parts = [np.bitwise_or.reduce(s) for s in segments(distance)]
    for i in range(len(parts)):
        left, chain = np.flatnonzero(~near), U64(0)
        for length in range(1, len(parts)):
            chain |= parts[(i + length - 1) % len(parts)]
            budget = length * distance // len(parts)
            left = left[np.bitwise_count(apart[left] & chain) <= budget]
        near[left] = np.bitwise_count(apart[left]) <= distance
    return near


def link_close(distance: int):
    """A handler that links the fingerprints of each group; it returns the first one of a component with each other."""

    def handle(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
        node = batch["node"].to_numpy()
        bits, size = node.view(U64), np.diff(cuts)
        first = np.repeat(cuts[:-1], size)
        other = np.flatnonzero(first != np.arange(len(first)))
        linked = close(bits[other], bits[first[other]], distance)
        a, b = [node[first[other[linked]]]], [node[other[linked]]]
        for at in np.unique(first[other[~linked]]).tolist():  # someone is not close to the first: follow the links
            end = int(cuts[np.searchsorted(cuts, at, "right")])
            waiting = np.arange(at, end)
            while len(waiting) > 1:
                root, waiting = waiting[0], waiting[1:]
                border = [root]
                while border and len(waiting):
                    found = close(bits[waiting], bits[border.pop()], distance)
                    border += waiting[found].tolist()
                    a.append(np.full(found.sum(), node[root]))
                    b.append(node[waiting[found]])
                    waiting = waiting[~found]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()), pa.array(np.concatenate(b), pa.int64())], names=["a", "b"])

    return handle


def close_links(nodes: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (column ``node``, each once) within ``distance`` bits.

    A key with more than about ``crowd`` fingerprints is dealt out in pairs of blocks, in which
    any two of them still meet.  One in ``COUNTED`` is enough to tell such keys, since their
    number decides only where fingerprints are compared, not which.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch["node"].to_numpy()
            keys, owner = meeting_keys(node.view(U64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(node[owner])], names=["key", "node"])

    listed = nodes.select("node").mapInArrow(run, "key long, node long")
    counted = listed.where(F.pmod(F.xxhash64("node"), F.lit(COUNTED)) == 0).groupBy("key").agg((COUNTED * F.count("*")).alias("members"))
    crowded = written(counted.where(F.col("members") > crowd), "crowded-keys")
    rows = join_written(listed, crowded, ["key"], "left").withColumn("members", F.coalesce("members", F.lit(1)))
    rows = deal_blocks(rows, F.col("members"), crowd).select("key", "low", "high", "node")
    return written(stream_groups(rows, ["key", "low", "high"], "node", link_close(distance)).distinct(), "close-fingerprints")


def similar_fingerprints(docs: DataFrame, size: int = 5, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows are linked when the fingerprints of their ``size``-word shingles differ in at most
    ``distance`` bits; ``component_id`` is the least doc_id of all linked rows.  A null or
    empty text has the fingerprint zero and is linked like any other.  Rows with a null id take
    part in links; a component in which no row has an id has none itself.  Repeated rows are
    alike, other columns of ``docs`` are ignored, and an empty table gives an empty one.
    """
    rows = written(fingerprints(docs, size), "fingerprints")
    nodes = written(rows.groupBy("node").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(close_links(nodes, distance))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = written(placed.select("node", "root").join(named, "root").select("node", "component_id"), "placed-fingerprints")
    return rows.join(placed, "node").select("doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of four-word shingles of all documents, linked within four bits."""
    return similar_fingerprints(read_table(spark, sf_dir, "documents"), size=4, distance=4)
