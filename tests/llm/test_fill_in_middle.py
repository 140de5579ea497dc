import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import fill_in_middle as fim

DOCS = "doc_id long, text string, n string, output string, form int"


def expected(doc_id, text, unit, seed=7, percent=100, spm=50):
    """The same law written plainly over Python strings."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up():
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n", "a", "no break", "é\nß€\n𝄞", "<", "<P>", "x<M>\ny", "S><", "a\r\nb\r\n", "€" * 70_000 + "\nend"]
    for _ in range(200):
        texts.append("".join(rng.choice("ab <>PSM\n\né€𝄞") for _ in range(rng.randrange(60))))
    return texts


@pytest.mark.parametrize("unit, percent, spm", [("line", 100, 50), ("character", 80, 30)])
def test_equals_plain_rule_and_is_reversible(spark, unit, percent, spm):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)
    rows = fim.fill_in_middle(docs, percent=percent, spm_percent=spm, unit=unit)
    rows = rows.withColumn("text", fim.original_text(F.col("output"), F.col("form"))).collect()
    assert sorted(tuple(r)[:6] for r in rows) == [expected(i, t, unit, percent=percent, spm=spm) for i, t in enumerate(texts)]
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_character_positions():
    text = "aé€𝄞 b" * 3
    index = fim.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    starts = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert (index.characters(starts) == np.arange(len(starts))).all()
    assert (index.bytes(np.arange(len(starts))) == starts).all()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb", "", "", 0), (None, "a\nb", "", "", 0), (None, None, None, None, None)], DOCS)
    rows = fim.fill_in_middle(docs).collect()
    assert rows[0] == rows[1] and rows[0].form != "plain" and rows[2].form == "plain"
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs, unit="word")
