import random
import re

import numpy as np
import pytest
import xxhash

from stratum.llm import simhash

DOCS = "doc_id long, text string, node string, key string, members int"


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(marks, distance):
    """Least number of each one's component, by comparing all fingerprints."""
    root = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def made_up(seed):
    """Long texts with a few words changed step by step, short texts, and odd ones."""
    rng, texts = random.Random(seed), [None, "", " \n\t", "one", "ONE", "one  two", "É é Ünï", "a b c d", "A\vb\fc\rd", "long " * 40_000]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 400, 1500]))]
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"W{rng.randrange(5000)}"
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, distance", [(4, 4), (5, 3)])
def test_groups_equal_all_pairs(spark, size, distance):
    texts = made_up(size)
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)
    found = sorted(tuple(r) for r in simhash.similar_fingerprints(docs, size, distance).collect())
    marks = [plain_fingerprint(t, size) for t in texts]
    assert found == [(i, f"{m:016x}", r) for i, (m, r) in enumerate(zip(marks, all_pairs(marks, distance)))]


@pytest.mark.parametrize("crowd", [50_000, 40])
def test_every_link_is_found(spark, crowd):
    """Fingerprints in chains of up to five changed bits, many of them under the same keys."""
    rng, marks = random.Random(3), [0, 1, (1 << 64) - 1]
    for _ in range(8):
        mark = rng.getrandbits(64)
        for _ in range(60):
            marks.append(mark)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                mark ^= 1 << bit
    for _ in range(300):
        marks.append(marks[20] ^ sum(1 << b for b in rng.sample(range(13), 6)))
    marks = list(dict.fromkeys(marks))
    signed = [int(x) for x in np.array(marks, np.uint64).astype(np.int64)]
    links = simhash.close_links(spark.createDataFrame([(m,) for m in signed], "node long"), 4, crowd).collect()
    number, root = {m: i for i, m in enumerate(signed)}, list(range(len(marks)))
    for a, b in links:
        low, high = sorted((root[number[a]], root[number[b]]))
        root = [low if r == high else r for r in root]
    assert root == all_pairs(marks, 4)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", "", "", 0), (3, "a b", "", "", 0), (3, "a b", "", "", 0), (None, None, None, None, None)], DOCS)
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.similar_fingerprints(docs).collect())
    assert found == [(-1, -1), (-1, 3), (3, 3), (3, 3)]
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0
