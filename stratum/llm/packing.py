"""Packing token sequences: tokenise documents, cut long ones, and fill sequences of fixed capacity.

Pieces are dealt evenly into groups of bounded size.  Each group starts from best-fit
decreasing and is then improved by local search: documents move or are exchanged between
underfull bins, always towards the fuller one, until the least filled bin is empty.  A
group wastes less than one sequence when its pieces allow it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import written
from stratum.llm.words import Words, find_words, slices
from stratum.session import read_table

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 20_000
KNOWN_WORDS = 1_500_000
LEARNED_TOGETHER = 4096
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that treats words between white space apart.

    Each different word is tokenised once and remembered by its hash; the memory is emptied
    when it holds more than ``KNOWN_WORDS`` words.  New words are tokenised
    ``LEARNED_TOGETHER`` at a time, since the tokenizer's results are far larger than their ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, examples: np.ndarray) -> None:
        data = words.data.tobytes()
        size, ids = np.zeros(len(examples), np.int32), [self.ids]
        for begin in range(0, len(examples), LEARNED_TOGETHER):
            part = examples[begin : begin + LEARNED_TOGETHER]
            texts = [data[a:b].decode() for a, b in zip(words.start[part].tolist(), words.end[part].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            size[begin : begin + len(part)] = [len(x) for x in found]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        at = len(self.ids) + np.cumsum(size, dtype=np.int64) - size
        where = np.searchsorted(self.keys, hashes)
        self.keys, self.at, self.size = (np.insert(x, where, y) for x, y in ((self.keys, hashes), (self.at, at), (self.size, size)))
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text's ids."""
        words = find_words(texts, apart=b".,:;!?")
        different, examples, number = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        if len(different):
            place = np.minimum(np.searchsorted(self.keys, different), max(0, len(self.keys) - 1))
            new = self.keys[place] != different if len(self.keys) else np.ones(len(different), dtype=bool)
            if new.any():
                self._learn(words, different[new], examples[new])
        place = np.searchsorted(self.keys, different)
        size, at = self.size[place][number], self.at[place][number]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[words.first]


@lru_cache(maxsize=2)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    return WordTokenizer(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document: its text's ids and the end id.

    Only longer documents are cut; all their pieces but the last are full.  A null or empty
    text is one piece with the end id.  Returns doc_id, piece, start, length and the CRC-32
    of the ids; repeated rows give repeated pieces, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_tokenizer(tokenizer)
        for batch in batches:
            for begin, end in slices(batch["text"]):
                ids, at = known.encode(batch["text"].slice(begin, end - begin))
                rows = []
                for r, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True), begin):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity]
                        rows.append((r, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, *columns = (np.array(x) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin with room for it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        k = bisect_left(room, (n, -1))
        left, b = room.pop(k) if k < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        if left > n:
            insort(room, (left - n, b))
    return bins


def _exchange(source: list[int], lengths: np.ndarray, place: np.ndarray, gap: np.ndarray) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """Pieces of ``source`` and what they are exchanged for, so that another bin becomes fuller.

    Tried in this order: a move, one for one, two for one, one for two.  The fullest result wins.
    """
    for i in source:
        n = lengths[i]
        fits = np.flatnonzero(gap >= n)
        if len(fits):
            return (i,), (-1 - int(fits[np.argmin(gap[fits])]),)
    others = np.flatnonzero(gap[place] > 0)
    size, most = lengths[others], gap[place[others]]
    for give in [*combinations(source, 1), *combinations(source, 2)]:
        more = lengths[list(give)].sum() - size
        good = np.where((more > 0) & (more <= most), more, 0)
        if len(good) and good.max() > 0:
            return give, (int(others[np.argmax(good)]),)
    order = np.argsort(place[others], kind="stable")
    same = np.flatnonzero(np.diff(place[others][order]) == 0)
    first, second = others[order[same]], others[order[same + 1]]
    for i in source:
        more = lengths[i] - lengths[first] - lengths[second]
        good = np.where((more > 0) & (more <= gap[place[first]]), more, 0)
        if len(good) and good.max() > 0:
            k = int(np.argmax(good))
            return (i,), (int(first[k]), int(second[k]))
    return None


def fill_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bin of each piece.  Ends when no fewer bins can do or the least filled bin is stuck.

    Every exchange takes tokens from the least filled bin to a fuller one, so the sum of
    squared fills rises each time and the search ends.
    """
    place = np.zeros(len(lengths), np.int64)
    for b, pieces in enumerate(best_fit(lengths, capacity)):
        place[pieces] = b
    fill = np.bincount(place, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    while np.count_nonzero(fill) > fewest:
        least = int(np.argmin(np.where(fill > 0, fill, capacity + 1)))
        gap = np.where(fill > 0, capacity - fill, 0)
        gap[least] = 0
        found = _exchange(np.flatnonzero(place == least).tolist(), lengths, place, gap)
        if found is None:
            break
        give, take = found
        other = -1 - take[0] if take[0] < 0 else int(place[take[0]])
        place[list(give)] = other
        place[[i for i in take if i >= 0]] = least
        moved = int(lengths[list(give)].sum() - sum(lengths[i] for i in take if i >= 0))
        fill[least] -= moved
        fill[other] += moved
    return np.unique(place, return_inverse=True)[1]


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is 1 to ``capacity``.

    Rows are numbered as they are written and dealt by that number, so repeated rows spread
    over all groups.
    """
    pieces = written(pieces.withColumn("dealt", F.monotonically_increasing_id()), "token-pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.drop("dealt").schema.add("sequence_id", "long").add("offset", "long")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("dealt")
        lengths = table["length"].to_numpy().astype(np.int64)
        group = table["group"][0].as_py()
        bins = fill_bins(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        _, first, count = np.unique(bins[order], return_index=True, return_counts=True)
        offset = np.zeros(len(lengths), np.int64)
        offset[order] = starts - np.repeat(starts[first], count)
        table = table.drop_columns(["dealt", "group"])
        return table.append_column("sequence_id", pa.array(group * (1 << 32) + bins)).append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("dealt"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their place in sequences of ``CAPACITY`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_pieces(read_table(spark, sf_dir, "documents"), tokenizer))
