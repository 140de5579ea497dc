"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document keeps its ``SKETCH`` least ones.  Inverted
lists of the first ``LISTED`` of them bring similar documents together, the union of two
sketches estimates their similarity, and every link is confirmed on the full shingle sets.

Documents with equal sets are one node.  Long lists never become all their pairs: first
each member is compared with the list's first one, which joins a group of near copies, and
then only members of different components are compared, inside tasks of bounded size that
return one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.groups import deal_blocks, join_labels, link_sets, stars, stream_groups
from stratum.llm.shared import join_written, written
from stratum.llm.words import U64, find_words, mix, slices, window_hashes
from stratum.session import read_table

SKETCH = 64
LISTED = 32
MISSED = 1e-8
BLOCK = 1000
BLOCK_SHINGLES = 1 << 24
NOTHING = np.iinfo(np.int32).max
FEATURES = "doc_id long, row long, text_hash long, n_shingles long, set_sum long, set_mix long, listed array<long>, kept array<int>"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 63-bit hashes of each text's runs of ``size`` words; a shorter text is one run."""
    words = find_words(texts)
    hashes, first = window_hashes(words, size)
    ends = np.searchsorted(first, words.first)
    counts = np.diff(words.first)
    out = []
    for r, n in enumerate(counts.tolist()):
        if n >= size:
            out.append(np.unique(hashes[ends[r] : ends[r + 1]] >> U64(1)).astype(np.int64))
        elif n:
            own = U64(n)
            for h in words.hash[words.first[r] : words.first[r + 1]]:
                own = mix(np.array([own ^ h], U64))[0]
            out.append(np.array([own >> U64(1)]).astype(np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out


def least_shared(similarity: float, sketch: int) -> int:
    """How many of ``sketch`` union values a pair that similar shares, but for a chance below ``MISSED``."""
    tail, shared = 0.0, 0
    while True:
        tail += comb(sketch, shared) * similarity**shared * (1 - similarity) ** (sketch - shared)
        if tail > MISSED:
            return max(1, shared)
        shared += 1


def document_features(docs: DataFrame, size: int) -> DataFrame:
    """Size, fingerprint and kept values of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                sets = shingle_sets(part["text"], size)
                with np.errstate(over="ignore"):
                    sums = [int(s.sum()) for s in sets]
                    mixed = [int(mix(s.astype(U64)).sum().astype(np.int64)) for s in sets]
                columns = [part["doc_id"], part["row"], part["text_hash"], pa.array(map(len, sets), pa.int64()), pa.array(sums, pa.int64())]
                listed = pa.array([s[:LISTED] for s in sets], pa.list_(pa.int64()))
                kept = pa.array([(s[:SKETCH] >> 32).astype(np.int32) for s in sets], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(mixed, pa.int64()), listed, kept], names=[x.split()[0] for x in FEATURES.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"), "text")
    return written(rows.mapInArrow(run, FEATURES), "document-sketches")


def inverted_lists(nodes: DataFrame, similarity: float) -> DataFrame:
    """Rows ``value, node, members``: the rarest kept values of each node that others have too.

    Two similar nodes share many kept values.  So they also meet when each is listed under
    its rarest ones only, leaving out as many as they must share, less one.  Passages that
    many documents quote thereby bring few of them together.
    """
    values = nodes.select("node", F.size("listed").alias("n"), F.explode("listed").alias("value"))
    values = values.join(values.groupBy("value").agg(F.count("*").alias("members")), "value")
    rare = values.groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("members", "value"))).alias("all"))
    shared = F.least(F.lit(least_shared(similarity, LISTED)), F.ceil(F.lit(similarity) * F.col("n") - 1e-9))
    rare = rare.select("node", F.explode(F.slice("all", F.lit(1), (F.col("n") - shared + 1).cast("int"))).alias("x"))
    return written(rare.where("x.members > 1").select("x.value", "node", "x.members"), "inverted-lists")


def sketch_table(kept: pa.Array) -> np.ndarray:
    """Kept values as rows of equal length, filled up with ``NOTHING``."""
    at = kept.offsets.to_numpy() - kept.offsets[0].as_py()
    out = np.full((len(kept), SKETCH), NOTHING, np.int32)
    size = np.diff(at)
    out[np.repeat(np.arange(len(kept)), size), np.arange(at[-1]) - np.repeat(at[:-1], size)] = kept.flatten().to_numpy()
    return out


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether rows of two sketch tables may be that similar, by the least values of their union."""
    reach = np.minimum(np.where(a[:, -1] == NOTHING, NOTHING - 1, a[:, -1]), np.where(b[:, -1] == NOTHING, NOTHING - 1, b[:, -1]))
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    inside = both <= reach[:, None]
    shared = ((both[:, 1:] == both[:, :-1]) & inside[:, 1:]).sum(axis=1)
    union = inside.sum(axis=1) - shared
    complete = (a[:, -1] == NOTHING) & (b[:, -1] == NOTHING)
    least = np.where(complete, similarity - 1e-9, least_shared(similarity, SKETCH) / SKETCH)
    return shared >= least * union


def full_sets(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and all its ``shingles``, for the nodes in ``pairs``; only their texts are read again."""
    ids = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = written(nodes.select("node", "text_hash").join(ids, "node"), "paired-texts")
    texts = join_written(docs.select("text", F.xxhash64("text").alias("text_hash")), wanted, ["text_hash"], "inner")
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                sets = [s.tobytes() for s in shingle_sets(batch["text"].slice(begin, end - begin), size)]
                yield pa.RecordBatch.from_arrays([batch["node"].slice(begin, end - begin), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return written(texts.mapInArrow(read, "node long, shingles binary"), "shingle-sets")


def confirm(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets overlap by ``percent`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = full_sets(pairs, docs, nodes, size)
    joined = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return written(joined.mapInArrow(compare, "a long, b long"), "confirmed-links")


def pairs_with_first(lists: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Each list's members paired with its first one, if their sketches are alike."""
    first = lists.groupBy("value").agg(F.min("node").alias("a"))
    pairs = lists.join(first, "value").where("a != node").select("a", F.col("node").alias("b")).distinct()
    sketches = nodes.select("node", "kept")
    pairs = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b").select("a", "b", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(alike(sketch_table(batch["x"]), sketch_table(batch["y"]), similarity)))

    return written(pairs.mapInArrow(run, "a long, b long"), "first-pairs")


def alike_across(lists: DataFrame, nodes: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Groups (least node ``a``, member ``b``) of nodes that are alike across components of one list.

    Lists of two and lists within one component are done.  Every alike pair is in a common
    group, and a list gives no more rows than it has members.
    """
    placed = lists.where("members > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("value").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("value")
    placed = deal_blocks(placed.join(mixed, "value"), F.col("members"), BLOCK).drop("members")
    rows = placed.join(nodes.select("node", "n_shingles", "kept"), "node")

    def handle(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
        node, root, size = (batch[x].to_numpy() for x in ("node", "root", "n_shingles"))
        labels = np.arange(len(batch))
        sketches = sketch_table(batch["kept"]) if len(batch) else None
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def examine(labels: np.ndarray) -> np.ndarray:
            a, b = (np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting.clear()
            good = alike(sketches[a], sketches[b], similarity)
            return join_labels(labels, a[good], b[good])

        pending = 0
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            reach = begin + np.searchsorted(size[begin:end], size[begin:end] / similarity + 1e-6, "right")
            for i in range(begin, end - 1):
                j = np.arange(i + 1, reach[i - begin])
                j = j[(root[j] != root[i]) & (labels[j] != labels[i])]
                waiting.append((np.full(len(j), i), j))
                pending += len(j)
                if pending > 20_000:
                    labels, pending = examine(labels), 0
        if waiting:
            labels = examine(labels)
        return stars(node, labels)

    return written(stream_groups(rows, ["value", "low", "high"], "n_shingles", handle).distinct(), "alike-groups")


def confirm_groups(groups: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among the members of each group, by comparing full shingle sets inside tasks.

    A block has up to about ``BLOCK`` members, and fewer if these have more than ``BLOCK_SHINGLES``.
    """
    long = F.ceil(F.sum("n_shingles") * F.lit(BLOCK) / F.lit(BLOCK_SHINGLES))
    sized = groups.join(nodes.select(F.col("node").alias("b"), "n_shingles"), "b")
    members = sized.groupBy("a").agg(F.greatest(F.count("*"), long).alias("members"))
    rows = groups.join(members, "a").select(F.col("a").alias("group"), F.col("b").alias("node"), "members")
    rows = deal_blocks(rows, F.col("members"), BLOCK).join(full_sets(groups, docs, nodes, size), "node")
    return written(stream_groups(rows, ["group", "low", "high"], "node", link_sets(percent)), "confirmed-links")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group of each document: ``doc_id, n_shingles, component_id, kept, text_hash, stays``.

    Two documents are linked when their sets of ``size``-word shingles overlap by
    ``percent`` or more.  ``component_id`` is the least doc_id of all linked documents, and
    that document is ``kept``.  A text without words has no shingles and no links.  Rows
    that repeat an id and its text are alike; a null id is kept when its group has no other.
    ``stays`` is true for exactly one row of a group.
    """
    similarity = percent / 100
    features = document_features(docs, size)
    key = ["set_sum", "set_mix", "n_shingles"]
    sets = written(features.where("n_shingles > 0").groupBy(*key).agg(F.min("row").alias("node")), "distinct-sets")
    nodes = features.join(sets.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node").drop("doc_id")
    nodes = written(nodes, "set-sketches")
    lists = inverted_lists(nodes, similarity)
    links = confirm(pairs_with_first(lists, nodes, similarity), docs, nodes, size, percent)
    more = confirm_groups(alike_across(lists, nodes, connected_components(links), similarity), docs, nodes, size, percent)
    roots = connected_components(links.union(more))
    groups = sets.join(roots, "node", "left").select(*key, F.coalesce("root", "node").alias("group"))
    placed = features.drop("kept", "listed").join(groups, key, "left")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    least = written(placed.where("group is not null").groupBy("group").agg(first), "group-firsts")
    placed = placed.join(least, "group", "left").withColumn("component_id", F.coalesce("first.doc_id", "doc_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    stays = F.coalesce(F.col("first.row") == F.col("row"), F.lit(True))
    return placed.select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "text_hash", stays.alias("stays"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), size=3, percent=85).drop("text_hash", "stays")
