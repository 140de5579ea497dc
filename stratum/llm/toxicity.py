"""Toxicity scores by the nearest labelled examples.

Texts are compared by the exact TF-IDF cosine over terms that labels depend on.  Examples
lie in blocks; each term knows its largest weight per block, which bounds what a block can
reach, so most blocks are never opened.  The nearest examples vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from stratum.llm.words import find_words, slices, substring_hashes, window_hashes
from stratum.session import read_table

EXAMPLES = 1500
NEIGHBOURS = 15
BLOCK = 64
STEMS = (4, 6, 8)
THRESHOLD = 0.3
NOT_LETTERS = bytes(b for b in range(0x80) if not (0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term: each whole word, and its first bytes in the lengths of ``STEMS``."""
    words = find_words(texts, NOT_LETTERS)
    if not len(words.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = substring_hashes(words.data, fold_case=True)
    stems = [hashed(words.start, np.minimum(words.end, words.start + n)) + np.uint64(n) for n in STEMS]
    return np.tile(words.row, 1 + len(STEMS)), np.concatenate([hashed(words.start, words.end), *stems])


def count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, terms and counts in order of text; terms are places in ``vocabulary`` if one is given."""
    row, term = find_terms(texts)
    if vocabulary is not None:
        if not len(vocabulary):
            row, term = row[:0], term[:0]
        place = np.minimum(np.searchsorted(vocabulary, term), max(0, len(vocabulary) - 1))
        if len(vocabulary):
            known = vocabulary[place] == term
            row, place = row[known], place[known]
        term = place
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    changed = np.ones(len(row), dtype=bool)
    changed[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    first = np.flatnonzero(changed)
    return row[first], term[first], np.diff(np.append(first, len(row)))


def count_all(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``count_terms`` of many texts, a slice at a time to save memory."""
    parts = []
    for begin, end in slices(texts):
        row, term, count = count_terms(texts.slice(begin, end - begin), vocabulary)
        parts.append((row + begin, term, count))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else count_terms(texts, vocabulary)


def choose_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Terms that toxic texts have more often, by a chi-squared test strict enough for so many terms."""
    row, term, _ = count_all(texts)
    terms, number = np.unique(term, return_inverse=True)
    bad = np.bincount(number, toxic[row], len(terms))
    all_texts = np.bincount(number, minlength=len(terms))
    shared = all_texts > 3  # fewer texts prove nothing
    terms, bad, all_texts = terms[shared], bad[shared], all_texts[shared]
    n, n_bad = len(toxic), toxic.sum()
    off = bad * (n - n_bad - (all_texts - bad)) - (all_texts - bad) * (n_bad - bad)
    scale = all_texts * (n - all_texts) * n_bad * (n - n_bad)
    significant = n * off.astype(float) ** 2 > 3 * np.log(max(2, len(terms))) * np.maximum(scale, 1)
    return terms[significant & (off > 0)]


def first_of_copies(texts: pa.Array) -> np.ndarray:
    """Numbers of texts without most (near) copies, told by their least hash of three words in a row."""
    least = np.arange(len(texts)).astype(np.uint64)
    for begin, end in slices(texts):
        words = find_words(texts.slice(begin, end - begin))
        hashes, first = window_hashes(words, 3)
        some, at = np.unique(words.row[first], return_index=True)
        if len(at):
            least[begin + some] = np.minimum.reduceat(hashes, at)
    return np.sort(np.unique(least, return_index=True)[1])


@dataclass
class ExampleIndex:
    """Inverted index of examples: postings of each term in order of block, and its largest weight in each."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    cuts: np.ndarray
    largest: np.ndarray
    without_terms: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine, ties by position, and their cosines; none at 0."""
        bound = weights @ self.largest[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(found) == k and bound[block] < cosines[-1] - 1e-9):
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(terms, weights, strict=True):
                part = slice(self.cuts[t, block], self.cuts[t, block + 1])
                scores[self.example[part] - block * BLOCK] += w * self.weight[part]
            hit = np.flatnonzero(scores > 0)
            found, cosines = np.concatenate([found, block * BLOCK + hit]), np.concatenate([cosines, scores[hit]])
            best = np.lexsort((found, -np.round(cosines, 9)))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
        """Share of toxic votes among the nearest examples, and their ids."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        found, cosines = self.nearest(terms, weights / np.linalg.norm(weights))
        votes = cosines * self.votes[found]
        return float((votes * self.toxic[found]).sum() / votes.sum()), self.ids[found]


def build_index(texts: pa.Array, ids: np.ndarray, toxic: np.ndarray, shares: tuple[float, float]) -> ExampleIndex:
    """Index of labelled texts; ``shares`` has how many labelled rows one clean and one toxic example stand for."""
    vocabulary = choose_terms(texts, toxic)
    row, term, count = count_all(texts, vocabulary)
    idf = np.log(1 + len(texts) / np.maximum(1, np.bincount(term, minlength=len(vocabulary))))
    weight = (1 + np.log(count)) * idf[term]
    votes = np.where(toxic == 1, shares[1], shares[0])
    norm = np.sqrt(np.bincount(row, weight**2, len(texts)))
    strongest = np.full(len(texts), len(vocabulary))
    strongest[row[::-1]] = term[::-1]
    order = np.lexsort((ids, strongest))  # examples with the same terms share blocks
    place = np.argsort(order)
    example, weight = place[row], weight / norm[row]
    blocks = -(-len(texts) // BLOCK)
    by_term = np.lexsort((example, term))
    example, weight, term = example[by_term], weight[by_term], term[by_term]
    cuts = np.searchsorted(term * blocks + example // BLOCK, np.arange(len(vocabulary))[:, None] * blocks + np.arange(blocks + 1))
    largest = np.zeros((len(vocabulary), blocks))
    np.maximum.at(largest, (term, example // BLOCK), weight)
    empty = norm == 0
    without = (votes * toxic)[empty].sum() / max(votes[empty].sum(), 1e-9)
    return ExampleIndex(vocabulary, idf, ids[order], toxic[order], votes[order], example, weight, cuts, largest, float(without))


def learn_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """An index of up to about ``examples`` toxic and as many clean labelled texts.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are left out.  Copies of
    a text would make its chance words look toxic, so one of them serves as example.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    shares = tuple(max(1.0, counts.get(k, 0) / examples) for k in (0, 1))
    part = F.when(F.col("toxic") == 1, 1 / shares[1]).otherwise(1 / shares[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * part).limit(3 * examples)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").limit(4 * examples).toArrow()
    texts = rows["text"].combine_chunks()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    alone = first_of_copies(texts)
    return build_index(texts.take(pa.array(alone)), rows["doc_id"].to_numpy()[alone], rows["toxic"].to_numpy()[alone].astype(np.int64), shares)


def score_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = THRESHOLD) -> DataFrame:
    """``docs``, without their text, with ``score`` (0 to 1), ``predicted`` and ``nearest`` (ids of the examples).

    A text with none of the index's terms, such as a null or empty one, gets the share of
    toxic examples among those without terms.  Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted", "nearest")
    names = [c for c in docs.columns if c != "text"]
    schema = docs.select(names).schema.add("score", "double").add("predicted", IntegerType()).add("nearest", ArrayType(LongType()))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                row, term, count = count_terms(part["text"], known.vocabulary)
                scores, nearest = np.full(len(part), known.without_terms), [[]] * len(part)
                texts, first = np.unique(row, return_index=True)
                for r, a, b in zip(texts.tolist(), first.tolist(), [*first[1:].tolist(), len(row)], strict=False):
                    scores[r], nearest[r] = known.score(term[a:b], count[a:b])
                found = [pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(nearest, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), *found], names=[*names, "score", "predicted", "nearest"])

    return docs.select(*names, "text").mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    return score_toxicity(docs, learn_toxicity(docs, labels))
