import random
import zlib
from collections import defaultdict

from stratum.llm.sharding import shard_documents

DOCS = "doc_id long, text string, lang string, size string, shard string, row string"


def check(spark, texts, shards, slack):
    docs = spark.createDataFrame([(i, t, random.choice(["en", "fr", None]), "x", "y", "z") for i, t in enumerate(texts)], DOCS)
    found = shard_documents(docs.repartition(5), shards).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    }
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
    for rows in by_shard.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    sizes = [sum(r.size for r in by_shard[k]) for k in range(shards)]
    assert max(sizes) - min(sizes) <= slack * sum(sizes) / shards + 2 * max(r.size for r in found)
    return found


def test_shards_are_even_and_equal_texts_stay_together(spark):
    random.seed(3)
    texts = ["é" * random.randrange(1, 400) + str(i) for i in range(3000)] + [None, ""]
    texts += [f"copy {i}" for i in range(30) for _ in range(4)]
    found = check(spark, texts, 24, 0.05)
    assert max(len({r.shard for r in found if texts[r.doc_id] == f"copy {i}"}) for i in range(30)) <= 2


def test_a_group_with_most_rows_is_split(spark):
    check(spark, ["same text"] * 900 + [str(i) * 5 for i in range(300)], 7, 0.05)


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, None, None, "", "", ""), (1, "a", "en", "", "", "")], DOCS)
    assert sum(1 for r in shard_documents(docs).collect() if 0 <= r.shard < 24) == 2
    assert shard_documents(docs.limit(0)).count() == 0
