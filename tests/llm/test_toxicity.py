import os

import numpy as np
import pyarrow as pa

from stratum.llm.toxicity import build_index, count_terms, learn_toxicity, score_toxicity


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(2)
    words = ["idiot", "moron", "clown", "house", "river", "stone", "trash", "green"]
    texts, toxic = [], []
    for _ in range(500):
        bad = rng.random() < 0.3
        texts.append(" ".join(rng.choice(words[:3] + words[6:7] if bad else words[3:6] + words[7:], rng.integers(1, 9))))
        toxic.append(int(bad))
    index = build_index(pa.array(texts), np.arange(500), np.array(toxic), (1.0, 1.0))
    dense = np.zeros((500, len(index.vocabulary)))
    row, term, count = count_terms(pa.array(texts), index.vocabulary)
    dense[row, term] = (1 + np.log(count)) * index.idf[term]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    for i in np.flatnonzero(dense.any(axis=1))[::7]:
        terms = np.flatnonzero(dense[i])
        found, cosines = index.nearest(terms, dense[i, terms], 15)
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][: len(cosines)])
        assert len(cosines) == min(15, np.count_nonzero(dense @ dense[i] > 0))
        assert np.allclose((dense @ dense[i])[index.ids[found]], cosines)


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = score_toxicity(docs.drop("lang"), learn_toxicity(docs, labels.where("doc_id % 3 != 0")))
    tested = found.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", "predicted").collect()
    bad = [r.predicted for r in tested if r.toxic]  # some thirty toxic examples in four languages teach most words only
    assert sum(bad) >= 0.5 * len(bad) and sum(r.predicted for r in tested if not r.toxic) <= 0.02 * len(tested)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "x" * 90_000, "c"), (None, "idiot", "d")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (2, None), (7, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = score_toxicity(docs, learn_toxicity(docs, known)).collect()
        assert len(found) == 4 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert score_toxicity(docs.limit(0), learn_toxicity(docs, labels)).count() == 0
