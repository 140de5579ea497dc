"""Language-model scores with stupid backoff over words.

The place being scored doesn't count for itself: every n-gram counts one less than it was found.

N-grams of all orders are counted over all documents.  Documents lie in blocks; a block sends
each of its n-grams once, with its count, to the part of the count table that the n-gram's hash
names.  The totals from there are joined back to the block, where the scores of words are
summed per document.  An n-gram that half of all documents share is still one entry per
block, so no part of the table is larger than others.  Nothing is held by the driver.

N-grams and texts travel as packed arrays, many to a row.  A hash has ``SPARE_BITS`` more bits than it
takes to number the n-grams of the corpus, so the chance that one takes another's count is
below one in ten million at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import written
from stratum.llm.words import Words, find_words, slices, window_hashes
from stratum.session import read_table

ORDER = 3
BACKOFF = 0.4
SPARE_BITS = 24
BLOCK_BYTES = 1 << 24
PART_NGRAMS = 1 << 22

SCORES = "doc_id long, n_words long, log_score double, mean_log_score double"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, grouped by significance, as the high ones are mostly 0."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: pa.Scalar, size: int) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def add_up(ngrams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order and the sums of their counts (1 each by default)."""
    if counts is None:
        ngrams = np.sort(ngrams)
    else:
        order = np.argsort(ngrams)
        ngrams, counts = ngrams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]])) if len(ngrams) else np.zeros(0, np.int64)
    if counts is None:
        return ngrams[first], np.diff(np.append(first, len(ngrams)))
    return ngrams[first], np.add.reduceat(counts, first) if len(first) else counts


def look_up(ngrams: np.ndarray, totals: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Totals of the n-grams ``wanted``; 0 for those not in the ascending ``ngrams``."""
    out = np.zeros(len(wanted), np.int64)
    if len(ngrams):
        order = np.argsort(wanted)  # a search in ascending order stays within the processor's cache
        wanted = wanted[order]
        at = np.minimum(np.searchsorted(ngrams, wanted), len(ngrams) - 1)
        out[order] = np.where(ngrams[at] == wanted, totals[at], 0)
    return out


def freeze(batches: list[pa.RecordBatch]) -> bytes:
    """Rows as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        for batch in batches:
            stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def thaw(value: pa.Scalar) -> Iterator[pa.RecordBatch]:
    """The batches that ``freeze`` was given."""
    yield from pa.ipc.open_stream(value.as_buffer())


def deal_blocks(docs: DataFrame) -> DataFrame:
    """Write ``doc_id, text`` in blocks of about ``BLOCK_BYTES`` of text, one row each, with their numbers of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, filled, n_words = TaskContext.get().partitionId() << 32, [], 0, 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": [block], "n_words": [n_words], "docs": [freeze(waiting)]})

        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                words = find_words(part["text"])
                if waiting and filled + len(words.data) > BLOCK_BYTES:
                    yield row()
                    block, waiting, filled, n_words = block + 1, [], 0, 0
                waiting.append(part)
                filled += len(words.data)
                n_words += len(words.hash)
        if waiting:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(rows.mapInArrow(run, "block long, n_words long, docs binary"), "text-blocks")


def block_ngrams(docs: pa.Scalar, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of orders 1 to ``order`` in a block, ascending, and their counts."""
    words = (find_words(batch["text"]) for batch in thaw(docs))
    return add_up(np.concatenate([window_hashes(w, n)[0] for w in words for n in range(1, order + 1)]) >> np.uint64(64 - bits))


def count_ngrams(blocks: DataFrame, order: int, bits: int, part_bits: int) -> DataFrame:
    """A row per block and part of the count table, with the n-grams that the block has there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch["block"], batch["docs"], strict=True):
                ngrams, counts = block_ngrams(docs, order, bits)
                part = (ngrams >> np.uint64(bits - part_bits)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                columns = {
                    "part": part[first],
                    "block": np.full(len(first), block.as_py()),
                    "size": np.diff(first, append=len(part)),
                    "ngrams": pa.array([pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(ngrams, first)[1:]], pa.binary()),
                    "counts": pa.array([pack(x) for x in np.split(counts, first)[1:]], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.select("block", "docs").mapInArrow(run, "part long, block long, size long, ngrams binary, counts binary")


def join_totals(entries: pa.Table) -> pa.Table:
    """For each block with n-grams in this part of the count table, their totals over all blocks, in order."""
    size = entries["size"].to_pylist()
    own = [np.cumsum(unpack(x, n), dtype=np.uint64) for x, n in zip(entries["ngrams"], size, strict=True)]
    counts = [unpack(x, n).astype(np.int64) for x, n in zip(entries["counts"], size, strict=True)]
    ngrams, totals = add_up(np.concatenate(own), np.concatenate(counts))
    found = pa.array([pack(totals[np.searchsorted(ngrams, x)]) for x in own], pa.binary())
    return entries.select(["part", "block", "size"]).append_column("totals", [found])


def log_scores(words: Words, counts: list[np.ndarray], total: int) -> np.ndarray:
    """Natural logarithm of each word's score after the words before it.

    ``counts[n - 1]`` has the total of the n-gram that ends with each word.  The longest n-gram
    with a total decides; every shorter step costs ``BACKOFF``.  A word without a total counts
    as one occurrence.
    """
    score = np.log(np.maximum(counts[0], 1) / max(1, total)) + np.log(BACKOFF) * (len(counts) - 1)
    for n in range(1, len(counts)):
        context = np.concatenate([[0], counts[n - 1][:-1]])[: len(words.hash)]
        found = (counts[n] > 0) & (context > 0)
        score[found] = np.log(counts[n][found] / context[found]) + np.log(BACKOFF) * (len(counts) - 1 - n)
    return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, n_words, log_score`` (sum over all words) and ``mean_log_score`` of each document,
    under the counts of all of them.

    A null or wordless text has the sum 0 and no mean.  Repeated rows score alike, and other
    columns are ignored.
    """
    blocks = deal_blocks(docs)
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    ngrams = max(1, total * order)
    bits = min(64, SPARE_BITS + ngrams.bit_length())
    part_bits = (ngrams // PART_NGRAMS).bit_length()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = block["docs"][0]
        known, _ = block_ngrams(docs, order, bits)
        answers = answers.sort_by("part")
        totals = [unpack(x, n).astype(np.int64) for x, n in zip(answers["totals"], answers["size"].to_pylist(), strict=True)]
        totals = np.concatenate([np.zeros(0, np.int64), *totals])
        elsewhere = totals > 1
        known, totals = known[elsewhere], totals[elsewhere] - 1
        out = []
        for batch in thaw(docs):
            words = find_words(batch["text"])
            counts = []
            for n in range(1, order + 1):
                hashes, first = window_hashes(words, n)
                counts.append(np.zeros(len(words.hash), np.int64))
                counts[-1][first + n - 1] = look_up(known, totals, hashes >> np.uint64(64 - bits))
            sums = np.concatenate([[0.0], np.cumsum(log_scores(words, counts, total))])
            n_words, log_score = np.diff(words.first), sums[words.first[1:]] - sums[words.first[:-1]]
            log_score[n_words == 0] = 0.0
            mean = pa.array(log_score / np.maximum(n_words, 1), mask=n_words == 0)
            columns = [batch["doc_id"], pa.array(n_words), pa.array(log_score), mean]
            out.append(pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "log_score", "mean_log_score"]))
        return pa.Table.from_batches(out)

    entries = count_ngrams(blocks, order, bits, part_bits)
    answers = entries.groupBy("part").applyInArrow(join_totals, "part long, block long, size long, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model of the same corpus."""
    return score_documents(read_table(spark, sf_dir, "documents"))
