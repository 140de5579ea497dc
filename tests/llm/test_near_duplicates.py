import random
import re

import numpy as np
import pytest

from stratum.llm import near_duplicates as nd
from stratum.llm.components import connected_components
from stratum.llm.groups import stars, stream_groups

DOCS = "doc_id long, text string, node string, kept string, row int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def made_up(seed):
    """Chains of edited copies, short texts, and passages that many texts quote."""
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = prose(40), []
    for _ in range(12):
        words = prose(rng.choice([5, 30, 90, 300]))
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
    texts += [" ".join(passage + prose(rng.randrange(12))) for _ in range(60)]
    texts += [None, "", " \n", "one", "One", "one two", "one two three", "two one", texts[0].upper(), texts[0], "long " * 40_000]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, percent, block, shingles", [(3, 85, 1000, 1 << 24), (5, 80, 7, 1 << 24), (3, 85, 1000, 300)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, block, shingles):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", shingles)
    texts = made_up(size)
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)
    found = nd.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in found} == brute_force(texts, size, percent)


def test_groups_that_fill_many_small_batches_stay_whole(spark):
    """Eleven large groups, read a few rows at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        rows = spark.range(990).selectExpr("id % 11 as group", "id as node", "cast(repeat('x', 8 * int(id % 5)) as binary) as shingles")
        found = stream_groups(rows, ["group"], "node", lambda batch, cuts: stars(batch["node"].to_numpy(), np.repeat(cuts[:-1], np.diff(cuts))))
        assert sorted(map(tuple, found.collect())) == sorted((i % 11, i) for i in range(990))
    finally:
        spark.conf.set(setting, before)


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(7, 7)]
    expected = {}
    for a, b in links:
        group = expected.get(a, {a}) | expected.get(b, {b})
        expected.update(dict.fromkeys(group, group))
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: min(g) for n, g in expected.items() if min(g) != n}


def test_estimate_uses_the_least_union_values():
    full = np.arange(32)[None] * 10
    assert nd.alike(full, full, 0.9).all() and not nd.alike(full, full + 1, 0.5).any()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d", "", "", 0), (None, None, "", "", 0), (3, "a b c d", "", "", 0), (3, "a b c d", "", "", 0)], DOCS)
    found = sorted(tuple(r)[:4] for r in nd.near_duplicates(docs, 3, 85).where("n_shingles > 0").fillna(-1).collect())
    assert found == [(-1, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0
