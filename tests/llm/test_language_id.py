import os
import random

import numpy as np
import pytest

from stratum.llm.language_id import Lattice, learn_languages, predict_languages
from stratum.llm.words import substring_hashes


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_cut(word, share):
    """Sum over all segmentations, by plain recursion."""
    if not word:
        return 1.0
    return sum(share[word[:n]] * every_cut(word[n:], share) for n in range(1, len(word) + 1) if word[:n] in share)


def test_forward_pass_sums_all_segmentations():
    rng = random.Random(3)
    share = {bytes(rng.choice(b"abc") for _ in range(rng.choice([1, 2, 3, 17]))): rng.random() for _ in range(15)}
    share |= {b"a": 0.1, b"b": 0.2, b"c": 0.3}
    data = np.frombuffer(b"".join(share), np.uint8)
    ends = np.cumsum([len(p) for p in share])
    hashes = substring_hashes(data)(np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    words = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 9))) for _ in range(50)]
    words += [word for word in share if len(word) > 9]
    lattice = Lattice(words, hashes[order], np.array([len(p) for p in share])[order])
    shares = np.array(list(share.values()))[order][:, None]
    forward = lattice.forward(shares)[lattice.zero + lattice.sizes, 0]
    assert np.allclose(forward, [every_cut(w, share) for w in words])
    assert np.allclose(lattice.backward(shares)[lattice.zero, 0], forward)


def test_held_out_texts(spark, vocabulary, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = learn_languages(docs.where("doc_id % 2 = 0"), vocabulary, sample_texts=60)
    found = predict_languages(docs.where("doc_id % 2 = 1"), model).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark, vocabulary):
    schema = "doc_id long, text string, lang string, score string, lang_pred int"
    texts = ["the house is green", "das haus ist grün und schön", None, "", "— 12 €", "Ünd", "漢字", "x" * 100_000]
    rows = [(i, t, ["en", "de", None][min(i, 2)], "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], schema)
    found = predict_languages(docs, learn_languages(docs, vocabulary)).collect()
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert len(found) == 9 and by_id[0][0] == "en" and by_id[1][0] == "de" and by_id[5][0] == "de"
    assert [by_id[i] for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert by_id[6][0] in ("en", "de")
    nothing = learn_languages(docs.where("lang is null"), vocabulary)
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}
    assert predict_languages(docs.limit(0), nothing).count() == 0
