import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm import language_model as lm

DOCS = "doc_id long, text string, n_words string"


def brute_force(texts, order=3, backoff=0.4):
    words = [(t or "").lower().split() for t in texts]
    total = sum(map(len, words))
    counts = Counter(tuple(w[i : i + n]) for w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    counts = {g: c - 1 for g, c in counts.items() if c > 1}  # without the place being scored

    def score(gram):
        if len(gram) == 1:
            return counts.get(gram, 1) / total
        return counts[gram] / counts[gram[:-1]] if gram in counts else backoff * score(gram[1:])

    def at(w, i):
        gram = tuple(w[max(0, i - order + 1) : i + 1])
        return backoff ** (order - len(gram)) * score(gram)

    return [(len(w), sum(math.log(at(w, i)) for i in range(len(w)))) for w in words]


def compare(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)
    found = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, (n, score) in enumerate(brute_force(texts)):
        assert found[i].n_words == n and found[i].log_score == pytest.approx(score, abs=1e-9)
        assert found[i].mean_log_score == (pytest.approx(score / n) if n else None)


@pytest.mark.parametrize(("block", "part"), [(1 << 24, 1 << 22), (60, 16)])
def test_scores_equal_plain_counts(spark, monkeypatch, block, part):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block)
    monkeypatch.setattr(lm, "PART_NGRAMS", part)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "B", "c", "dé", "e"], [9, 5, 3, 2, 1], k=rng.randrange(30))) for _ in range(60)]
    compare(spark, [*texts, None, "", "unseen", texts[0], "once more " * 400])


@pytest.mark.parametrize("texts", [[None, "", " "], ["one"], ["a b c"]])
def test_texts_that_share_nothing(spark, texts):
    compare(spark, texts)


def test_numbers_survive_packing():
    values = np.array([0, 1, 255, 1 << 40, (1 << 64) - 1], np.uint64)
    assert (lm.unpack(pa.scalar(lm.pack(values)), len(values)) == values).all()
    assert len(lm.unpack(pa.scalar(lm.pack(values[:0])), 0)) == 0


def test_empty_corpus(spark):
    assert lm.score_documents(spark.createDataFrame([], DOCS)).count() == 0
