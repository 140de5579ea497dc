"""Sharding by k-d tree: documents that are alike in their metadata share a shard, and shards are of even size.

The tree grows level by level, all nodes of a level at once.  A split lies at the weighted
median of the node's widest dimension.  It is found by summing sizes per value range, then
looking only into the range that holds it.  Only such sums reach the driver; their number
depends on the number of shards, not on the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.shared import written
from stratum.session import read_table

SHARDS = 24
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 21, 21
SHIFTS = (50, 39, 30, ROW_BITS, 10, 0)
TOLERANCE = 0.001
GROUP_TOLERANCE = 0.02


@dataclass
class Node:
    """A tree node for the shards from ``first`` up to ``last``; rows with a key below ``cut`` go left."""

    first: int
    last: int
    dimension: str = ""
    cut: int = 0
    children: list[Node] = field(default_factory=list)

    def locate(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.children:
            return F.lit(self.first)
        left, right = self.children
        return F.when(F.col(self.dimension) < self.cut, left.locate()).otherwise(right.locate())


def with_keys(docs: DataFrame, dimensions: dict[str, Column], text: Column) -> DataFrame:
    """Add one whole-number key per dimension; its value (0 to 1) decides, then the text, then the row.

    Rows with equal values can thus be split anywhere, and equal texts lie side by side.
    """
    row = F.monotonically_increasing_id()
    docs = docs.withColumns({"row": row, "order": F.pmod(F.xxhash64(text), F.lit(1 << TEXT_BITS))})
    order = F.shiftleft("order", ROW_BITS) + F.pmod(F.xxhash64("row"), F.lit(1 << ROW_BITS))
    top = (1 << VALUE_BITS) - 1
    values = {name: F.least(F.lit(top), (c * (1 << VALUE_BITS)).cast("long")) for name, c in dimensions.items()}
    return docs.withColumns({name: F.shiftleft(v, TEXT_BITS + ROW_BITS) + order for name, v in values.items()}).drop("order")


def _choose(nodes: list[Node], column: str, values: dict[int, object]) -> Column:
    """The entry of ``values`` for the node in ``column``."""
    return F.coalesce(*(F.when(F.col(column) == n.first, F.lit(values[n.first])) for n in nodes))


def _find_cuts(df: DataFrame, nodes: list[Node], total: dict[int, int]) -> None:
    """Set the cut of every node where the left part's share of its size is reached."""
    low = {n.first: 0 for n in nodes}
    below = {n.first: 0 for n in nodes}
    open_nodes = nodes
    for shift, before in zip(SHIFTS, (62, *SHIFTS), strict=False):
        if not open_nodes:
            break
        key = F.coalesce(*(F.when(F.col("node") == n.first, F.col(n.dimension)) for n in open_nodes))
        start = _choose(open_nodes, "node", low)
        inside = df.select("node", "size", key.alias("key"), start.alias("start"))
        inside = inside.where((F.col("key") >= F.col("start")) & (F.col("key") < F.col("start") + (1 << before)))
        cell = F.shiftright(F.col("key") - F.col("start"), shift)
        sums: dict[int, list[tuple[int, int]]] = {}
        for node, at, size in inside.groupBy("node", cell.alias("cell")).agg(F.sum("size")).collect():
            sums.setdefault(node, []).append((at, size))
        still_open = []
        for n in open_nodes:
            left, right = n.children
            target = total[n.first] * (left.last - left.first) / (n.last - n.first)
            share = total[n.first] / (n.last - n.first)
            for at, size in sorted(sums.get(n.first, [])):
                if below[n.first] + size >= target:
                    break
                below[n.first] += size
            else:
                at, size = 1 << (before - shift), 0
            start_cell = low[n.first] + (at << shift)
            nearer = start_cell if target - below[n.first] < below[n.first] + size - target else start_cell + (1 << shift)
            low[n.first], n.cut = start_cell, nearer
            if size > share * (GROUP_TOLERANCE if shift == ROW_BITS else TOLERANCE):
                still_open.append(n)
        open_nodes = still_open


def grow_tree(df: DataFrame, dimensions: list[str], shards: int) -> Node:
    """A k-d tree over the keys of ``df`` whose leaves have about equal sums of ``size``.

    The widest dimension of a node is the one whose keys span most of their whole range.
    """
    root = Node(0, shards)
    nodes = [root]
    whole: dict[str, int] = {}
    while nodes := [n for n in nodes if n.last - n.first > 1]:
        placed = df.withColumn("node", root.locate())
        spans = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
        found = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("size").alias("total"), *spans).collect()}
        if not whole:
            whole = {d: max(1, found[0][d] if found else 1) for d in dimensions}
        total = {}
        for n in nodes:
            row = found.get(n.first)
            total[n.first] = row["total"] if row else 0
            n.dimension = max(dimensions, key=lambda d: row[d] / whole[d]) if row else dimensions[0]
        for n in nodes:
            middle = (n.first + n.last) // 2
            n.children = [Node(n.first, middle), Node(middle, n.last)]
        _find_cuts(placed, nodes, total)
        nodes = [child for n in nodes for child in n.children]
    return root


def number_rows(df: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2 … within each shard, numbered per written block and shifted by the blocks before."""
    df = df.withColumn("block", F.shiftright("row", 33))
    counts = df.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    return df.withColumn("inside", inside).join(before, ["shard", "block"]).withColumn("slot", F.col("before") + F.col("inside"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document; shards hold about equal bytes (text and 8 per row).

    Dimensions are language and length, which equal texts share: they stay together unless
    they weigh more than a fiftieth of a shard.  A null text, language or id takes part
    like any other value.  Returns doc_id, size, text_crc32, law, shard, slot, grown_shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    language = F.pmod(F.xxhash64(F.coalesce("lang", F.lit(""))), F.lit(1000)) / 1000
    df = with_keys(
        docs.select("doc_id", "text", "lang"),
        {"by_language": language, "by_length": F.log2(size.cast("double")) / 64},
        text,
    )
    df = df.select("doc_id", "row", size.alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "by_language", "by_length")
    df = written(df, "document-metadata")
    tree = grow_tree(df, ["by_language", "by_length"], shards)
    return number_rows(df.withColumn("shard", tree.locate())).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in ``SHARDS`` shards of about equal bytes."""
    return shard_documents(read_table(spark, sf_dir, "documents"))
