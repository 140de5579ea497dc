"""Language identification with one unigram model of word pieces per language.

A word may be cut into pieces of a fixed public vocabulary in many ways.  Its probability in
a language is the sum over all of them, which a forward pass along the word gives.  The
piece probabilities are learned from labelled texts by expectation maximisation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import Words, find_words, slices, substring_hashes
from stratum.session import read_table

UNKNOWN = "und"
SAMPLE_TEXTS = 500
ROUNDS = 3
LONGEST_WORD = 48
LEAST_SHARE = 1e-7
SCALE = 8.0
KNOWN_WORDS = 1_000_000
NOT_LETTERS = bytes(b for b in range(0x80) if not (0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))


def read_pieces(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the lower-case pieces of a sentencepiece vocabulary and of all single bytes; and their lengths.

    A space marks a piece that begins a word.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    pieces = {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in plain}
    pieces = [p for p in pieces | {bytes([b]) for b in range(256)} if p]
    size = np.array([len(p) for p in pieces])
    ends = np.cumsum(size)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    hashes, first = np.unique(substring_hashes(data)(ends - size, ends), return_index=True)
    return hashes, size[first]


class Lattice:
    """All places where pieces of a vocabulary fit into some words.

    ``steps`` has, for each distance from a word's start and each piece length, the words
    with such a piece ending there; a word occurs once at most in a step.
    """

    def __init__(self, words: list[bytes], pieces: np.ndarray, lengths: np.ndarray):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(self.sizes) - self.sizes
        self.zero = start + np.arange(len(words))  # a word of n bytes has n + 1 places
        hashed = substring_hashes(np.frombuffer(b"".join(words), np.uint8))
        self.steps: list[tuple[int, np.ndarray, np.ndarray]] = []
        possible = np.unique(lengths)
        for n in range(1, int(self.sizes.max(initial=0)) + 1):
            word = np.flatnonzero(self.sizes >= n)
            end = start[word] + n
            for length in possible[possible <= n].tolist():
                h = hashed(end - length, end)
                piece = np.minimum(np.searchsorted(pieces, h), len(pieces) - 1)
                hit = pieces[piece] == h
                if hit.any():
                    self.steps.append((length, self.zero[word[hit]] + n, piece[hit]))

    def forward(self, shares: np.ndarray) -> np.ndarray:
        """For each place the sum over all ways to cut what lies before it in its word."""
        out = np.zeros((int(self.sizes.sum()) + len(self.sizes), shares.shape[1]))
        out[self.zero] = 1
        for length, end, piece in self.steps:
            out[end] += out[end - length] * shares[piece]
        return out

    def backward(self, shares: np.ndarray) -> np.ndarray:
        """The same sums over what lies behind each place."""
        out = np.zeros((int(self.sizes.sum()) + len(self.sizes), shares.shape[1]))
        out[self.zero + self.sizes] = 1
        for length, end, piece in reversed(self.steps):
            out[end - length] += out[end] * shares[piece]
        return out


@dataclass
class LanguageModel:
    """Piece probabilities (pieces x languages), scaled by ``SCALE`` per byte against underflow."""

    languages: list[str]
    pieces: np.ndarray
    lengths: np.ndarray
    shares: np.ndarray
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    logs: np.ndarray | None = None

    def word_logs(self, words: Words) -> np.ndarray:
        """Log probability of each word in each language; each different word is worked out once."""
        different, examples, number = np.unique(words.hash, return_index=True, return_inverse=True)
        if self.logs is None or len(self.keys) > KNOWN_WORDS:
            self.keys, self.logs = np.zeros(0, np.uint64), np.zeros((0, len(self.languages)), np.float32)
        place = np.searchsorted(self.keys, different)
        new = np.ones(len(different), dtype=bool)
        if len(self.keys):
            new = self.keys[np.minimum(place, len(self.keys) - 1)] != different
        if new.any():
            logs = [self._score(part) for part in _chunks(spelled(words, examples[new]), 20_000)]
            self.keys = np.insert(self.keys, place[new], different[new])
            self.logs = np.insert(self.logs, place[new], np.concatenate(logs), axis=0)
        return self.logs[np.searchsorted(self.keys, different)][number]

    def _score(self, words: list[bytes]) -> np.ndarray:
        lattice = Lattice(words, self.pieces, self.lengths)
        totals = lattice.forward(self.shares)[lattice.zero + lattice.sizes]
        return np.log(totals) - lattice.sizes[:, None] * np.log(SCALE)


def _chunks(items: list, size: int) -> Iterator[list]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


def spelled(words: Words, numbers: np.ndarray) -> list[bytes]:
    """The bytes of some words, each after a space."""
    data = words.data.tobytes().lower()
    return [b" " + data[a:b] for a, b in zip(words.start[numbers].tolist(), words.end[numbers].tolist(), strict=True)]


def letter_words(texts: pa.Array) -> Words:
    return find_words(texts, NOT_LETTERS, longest=LONGEST_WORD)


def learn_languages(texts: DataFrame, vocabulary: str, sample_texts: int = SAMPLE_TEXTS, rounds: int = ROUNDS) -> LanguageModel:
    """A model from ``text`` and ``lang``; rows that lack either are left out.

    About ``sample_texts`` texts per language (twice that at most) are learned from; this
    bounds what the driver works on.  Everything else about a model is independent of size.
    """
    texts = texts.where("text is not null and lang is not null").select("lang", F.lower("text").alias("text"))
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(counts)
    pieces, lengths = read_pieces(vocabulary)
    uses: dict[bytes, np.ndarray] = {}
    for k, lang in enumerate(languages):
        chosen = texts.where(F.col("lang") == lang)
        if counts[lang] > sample_texts:
            chosen = chosen.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * sample_texts / counts[lang]))
        for column in chosen.select("text").limit(2 * sample_texts).toArrow()["text"].chunks:
            for begin, end in slices(column):
                words = letter_words(column.slice(begin, end - begin))
                _, examples, n = np.unique(words.hash, return_index=True, return_counts=True)
                for word, count in zip(spelled(words, examples), n.tolist(), strict=True):
                    uses.setdefault(word, np.zeros(len(languages)))[k] += count
    return LanguageModel(languages, pieces, lengths, _learn_shares(uses, pieces, lengths, len(languages), rounds))


def _learn_shares(uses: dict[bytes, np.ndarray], pieces: np.ndarray, lengths: np.ndarray, languages: int, rounds: int) -> np.ndarray:
    """Piece probabilities under which the words are likeliest, from even ones in a few rounds."""
    lattices = [(Lattice(part, pieces, lengths), np.array([uses[w] for w in part])) for part in _chunks(list(uses), 20_000)]
    scale = SCALE ** lengths[:, None]
    shares = np.full((len(pieces), languages), 1 / len(pieces))
    for _ in range(rounds):
        expected = np.full(shares.shape, 0.01)
        for lattice, counts in lattices:
            before, behind = lattice.forward(shares * scale), lattice.backward(shares * scale)
            weight = np.repeat(counts / before[lattice.zero + lattice.sizes], lattice.sizes + 1, axis=0)
            for length, end, piece in lattice.steps:
                uses_here = before[end - length] * (shares * scale)[piece] * behind[end] * weight[end]
                np.add.at(expected, piece, uses_here)
        shares = np.maximum(expected / expected.sum(axis=0), LEAST_SHARE)
    return shares * scale


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, without their text, with ``lang_pred`` and ``score``, the probability of that language against the others.

    The whole text counts.  A text that is null or has no letter of any script is ``und`` with score 0, as
    is every text if the model knows no language.  Columns of these names are replaced.
    """
    shared: Broadcast[LanguageModel] = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score").withColumn("_letters", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).otherwise("")).drop("text")
    names = [c for c in docs.columns if c != "_letters"]
    schema = docs.select(names).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for begin, end in slices(batch["_letters"]):
                part = batch.slice(begin, end - begin)
                best, score = _decide(part["_letters"], known)
                columns = [*(part[n] for n in names), pa.array(best, pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def _decide(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    words = letter_words(texts)
    if not len(words.hash) or not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    logs = np.zeros((len(words.hash) + 1, len(model.languages)))
    np.cumsum(model.word_logs(words), axis=0, dtype=np.float64, out=logs[1:])
    total = logs[words.first[1:]] - logs[words.first[:-1]]
    best = total.argmax(axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    empty = words.first[1:] == words.first[:-1]
    names = [UNKNOWN if none else model.languages[k] for k, none in zip(best.tolist(), empty.tolist(), strict=True)]
    return names, np.where(empty, 0.0, 1 / odds.sum(axis=1))


def document_languages(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document; a quarter of the labelled ones is held out from learning."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = learn_languages(docs.where("doc_id is not null and not held_out"), vocabulary)
    return predict_languages(docs.drop("lang"), model)
