"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds the words of all items and is small; documents are streamed against it.
Only runs of words that all occur in some item can match, so the words of a document are
first compared as an array and the automaton is walked along the remaining runs only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import written
from stratum.llm.words import NOT_ALPHANUMERIC, find_words, slices, text_buffers
from stratum.session import read_table

WINDOW = 10
GROUP_WORDS = 100_000
SPANS = "array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>"
MATCH = f"struct<items: array<string>, spans: {SPANS}>"


@dataclass
class Match:
    """Items found in a text, and where: first word, word after the last, first byte, byte after the last."""

    items: set[str] = field(default_factory=set)
    spans: list[tuple[int, int, int, int]] = field(default_factory=list)

    @property
    def n_hit(self) -> int:
        return sum(last - first for first, last, _, _ in self.spans)

    def add(self, span: tuple[int, int, int, int]) -> None:
        """Add a span, joining those that it overlaps or touches; they mostly come in order."""
        if self.spans and self.spans[-1][1] < span[0]:
            self.spans.append(span)
            return
        near = [x for x in self.spans if x[1] >= span[0] and x[0] <= span[1]]
        apart = [x for x in self.spans if x[1] < span[0] or x[0] > span[1]]
        first, last, start, end = zip(*near, span, strict=True)
        self.spans = sorted([*apart, (min(first), max(last), min(start), max(end))])

    def as_row(self) -> dict:
        spans = [dict(zip(("first", "last", "start", "end"), x, strict=True)) for x in self.spans]
        return {"items": sorted(self.items), "spans": spans}


class Automaton:
    """Suffix automaton of several word sequences, walked with the longest match so far.

    ``windows`` names the items that hold a state's words as a window; ``whole`` the items
    shorter than a window, with their length, that end a match in that state.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: list[set[str]] = [set() for _ in self.next]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for name, words in items:
            state, length = 0, 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.windows[self.suffix(state)].add(name)
            if 0 < length < window:
                self.whole[state].append((length, name))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        old = self.next[last].get(word)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        state = self._add(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            self.link[state] = old if self.length[old] == self.length[at] + 1 else self._split(at, word, old)
        return state

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        state = self._add(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = state
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = state
            at = self.link[at]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The state and length of the longest match that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def suffix(self, state: int) -> int:
        """The state of the last ``window`` words of a match in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state


@dataclass
class ItemIndex:
    """What a task needs of the test items: their words in order of hash, and the automaton."""

    vocabulary: np.ndarray
    automaton: Automaton
    shortest: int


def build_index(items: list[tuple[str, str | None]], window: int = WINDOW) -> ItemIndex | None:
    """Index of (item id, text); items without words match nothing, and None means no item has any."""
    words = find_words(pa.array([t for _, t in items], pa.string()), NOT_ALPHANUMERIC)
    hashes, first = words.hash, words.first
    if not len(hashes):
        return None
    vocabulary = np.unique(hashes)
    numbers = np.searchsorted(vocabulary, hashes).tolist()
    sequences = [(name, numbers[first[i] : first[i + 1]]) for i, (name, _) in enumerate(items) if first[i] < first[i + 1]]
    return ItemIndex(vocabulary, Automaton(sequences, window), min(window, min(len(s) for _, s in sequences)))


def _runs(known: np.ndarray, row: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Ranges of at least ``shortest`` known words within one text."""
    breaks = np.ones(len(known) + 1, dtype=bool)
    breaks[1:-1] = (known[1:] != known[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(breaks)
    long = known[at[:-1]] & (np.diff(at) >= shortest)
    return zip(at[:-1][long].tolist(), at[1:][long].tolist(), strict=True)


def match_texts(texts: pa.Array, index: ItemIndex | None) -> tuple[np.ndarray, dict[int, Match]]:
    """The number of words of each text, and the matches of those texts that have any."""
    words = find_words(texts, NOT_ALPHANUMERIC)
    counts = np.diff(words.first)
    found: dict[int, Match] = {}
    if index is None or not len(words.hash):
        return counts, found
    number = np.minimum(np.searchsorted(index.vocabulary, words.hash), len(index.vocabulary) - 1)
    known, row = index.vocabulary[number] == words.hash, words.row
    base, machine = text_buffers(texts)[1], index.automaton
    for begin, end in _runs(known, row, index.shortest):
        state = length = 0
        r = int(row[begin])
        for i, word in enumerate(number[begin:end].tolist(), begin):
            state, length = machine.step(state, length, word)
            names = [(size, name) for size, name in machine.whole[state] if size <= length]
            if length >= machine.window:
                names += [(machine.window, name) for name in machine.windows[machine.suffix(state)]]
            if names:
                first = i + 1 - max(size for size, _ in names)
                span = (first - words.first[r], i + 1 - words.first[r], words.start[first] - base[r], words.end[i] - base[r])
                match = found.setdefault(r, Match())
                match.items.update(name for _, name in names)
                match.add(tuple(map(int, span)))
    return counts, found


def cut(text: str, index: ItemIndex, max_coverage: float) -> str | None:
    """``text`` without its hit spans; None if they are more than ``max_coverage`` of its words.

    Cutting can bring words together that match again, so it goes on until nothing does.
    """
    while True:
        counts, found = match_texts(pa.array([text]), index)
        if not found:
            return text
        if found[0].n_hit > max_coverage * counts[0]:
            return None
        text = without(text, [(start, end) for _, _, start, end in found[0].spans])


def without(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` with a line break in place of each range of its bytes."""
    data, parts, at = text.encode(), [], 0
    for start, end in ranges:
        parts.append(data[at:start])
        at = end
    return b"\n".join([*parts, data[at:]]).decode()


def add_matches(texts: pa.Array, before: pa.Array, index: ItemIndex | None) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and its matches with the items of ``index`` and those ``before``."""
    counts, found = match_texts(texts, index)
    rows = before.to_pylist() if before.null_count < len(before) else [None] * len(before)
    for r, match in found.items():
        if rows[r]:
            match.items.update(rows[r]["items"])
            for span in sorted(tuple(x.values()) for x in rows[r]["spans"]):
                match.add(span)
        rows[r] = match.as_row()
    return counts, pa.array(rows, before.type)


def item_groups(items: DataFrame, group_words: int = GROUP_WORDS, window: int = WINDOW) -> Iterator[ItemIndex]:
    """Indexes of all test items, each over about ``group_words`` words at most."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where(F.col("text").isNotNull())
    group: list[tuple[str, str]] = []
    size = 0
    for name, text in rows.toLocalIterator():
        group.append((name, text))
        size += len(text) // 5 + 1
        if size >= group_words:
            yield from filter(None, [build_index(group, window)])
            group, size = [], 0
    yield from filter(None, [build_index(group, window)])


def match_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW, group_words: int = GROUP_WORDS) -> DataFrame:
    """``doc_id`` of every document with ``n_words``, ``n_hit``, ``item_ids`` (sorted) and hit ``spans``.

    ``items`` has item_id and text.  A document word is hit inside any occurrence of
    ``window`` consecutive words of an item, or of a whole shorter item.  Null or wordless
    texts have no hits, repeated rows are matched alike, and other columns are ignored.
    Items beyond ``group_words`` words are matched in further passes over the documents, so
    that an automaton always fits a task.
    """
    df = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(MATCH).alias("match"))
    schema = df.schema
    groups = item_groups(items, group_words, window)
    for k, index in enumerate(chain([next(groups, None)], groups)):  # without items, words are still counted
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, end in slices(batch["text"]):
                    part = batch.slice(begin, end - begin)
                    counts, match = add_matches(part["text"], part["match"], shared.value)
                    yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], pa.array(counts), match], names=part.schema.names)

        if k:
            df = written(df, "item-matches")
        df = df.mapInArrow(run, schema)
    return df.select(
        "doc_id",
        "n_words",
        F.coalesce(F.aggregate("match.spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"]), F.lit(0)).alias("n_hit"),
        F.coalesce(F.array_sort("match.items"), F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("match.spans", F.array().cast(SPANS)).alias("spans"),
    )


def remove_matches(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5, group_words: int = GROUP_WORDS) -> DataFrame:
    """``docs`` with every hit span cut out of ``text``.

    A document with more than ``max_coverage`` of its words in such spans is removed.  All
    other rows and columns stay; texts without a match are unchanged.  The spans of all items
    are judged and cut together, however many groups of ``group_words`` words the items fill.
    """
    groups = [docs.sparkSession.sparkContext.broadcast(index) for index in item_groups(items, group_words)]
    if len(groups) > 1:
        return _remove_in_passes(docs, groups, max_coverage)
    schema, at = docs.schema, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(at)):
                part = batch.slice(begin, end - begin)
                _, found = match_texts(part.column(at), groups[0].value)
                if found:
                    yield _with_texts(part, at, {r: cut(part.column(at)[r].as_py(), groups[0].value, max_coverage) for r in found})
                else:
                    yield part

    return docs.mapInArrow(run, schema) if groups else docs


def _with_texts(part: pa.RecordBatch, at: int, changed: dict[int, str | None]) -> pa.RecordBatch:
    """``part`` with other texts in column ``at`` for the rows in ``changed``, and without those where it has None."""
    texts, keep = part.column(at).to_pylist(), np.ones(len(part), dtype=bool)
    for r, text in changed.items():
        texts[r], keep[r] = text, text is not None
    return part.set_column(at, part.schema.field(at), pa.array(texts, part.column(at).type)).filter(pa.array(keep))


def _remove_in_passes(docs: DataFrame, groups: list[Broadcast], max_coverage: float) -> DataFrame:
    """``remove_matches`` for several groups of items: each is matched in a pass of its own, then all spans are cut.

    Cut texts go through all passes again until none of them matches.
    """
    at, last = docs.columns.index("text"), len(docs.columns)
    df = docs.withColumn("_match", F.lit(None).cast(MATCH))
    schema, clean = df.schema, None

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed: dict[int, str | None] = {}
            counts = np.diff(find_words(batch.column(at), NOT_ALPHANUMERIC).first)
            for r, (text, match) in enumerate(zip(batch.column(at).to_pylist(), batch.column(last).to_pylist(), strict=True)):
                hit = sum(x["last"] - x["first"] for x in match["spans"])
                changed[r] = None if hit > max_coverage * counts[r] else without(text, [(x["start"], x["end"]) for x in match["spans"]])
            left = _with_texts(batch, at, changed)
            yield left.set_column(last, left.schema.field(last), pa.nulls(len(left), left.column(last).type))

    while True:
        for shared in groups:

            def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for begin, end in slices(batch.column(at)):
                        part = batch.slice(begin, end - begin)
                        _, match = add_matches(part.column(at), part.column(last), shared.value)
                        yield part.set_column(last, part.schema.field(last), match)

            df = written(df.mapInArrow(run, schema), "item-matches")
        done = df.where("_match is null").drop("_match")
        clean = done if clean is None else clean.union(done)
        df = written(df.where("_match is not null").mapInArrow(cut_all, schema), "cut-texts")
        if df.isEmpty():
            return clean


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that also occur in a test item, and a digest of those items."""
    df = match_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
