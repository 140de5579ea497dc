import random
import re
from collections import Counter, defaultdict

import pytest

from stratum.llm import source_divergence as sd

DOCS = "doc_id long, text string, lang string, source string, term string, n int, value string"


def plain_audit(rows, min_documents, top):
    """The same audit term by term and source by source."""
    used, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in ((x or "" for x in r) for r in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        used[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_documents]
        sources = sorted(s for x, s in used if x == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(used[lang, s]) for s in sources}
        q = shares(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if used[lang, s][t] and p[s][t] > q[t]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def made_up():
    """Sources with a taste of their own, one of them with most documents, and odd rows."""
    rng, rows = random.Random(8), []
    for lang in ("en", "fr"):
        words = [f"{lang}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)] + ["été", "\U00010437x", "Äb"]
        for source in range(7):
            rng.shuffle(words)
            weights = [1 / (i + 1) for i in range(len(words))]
            for _ in range(30 if source == 0 else 4):
                rows.append((" ".join(rng.choices(words, weights, k=rng.randrange(120))).title(), lang, f"s{source}"))
    rows += [(None, "en", "quiet"), ("12 34", "en", "quiet"), ("once only", None, None), (None, "xx", "a"), ("A a a-a", None, "b"), ("a b", None, "b"), ("a", None, "c")]
    return rows + rows[:3]


@pytest.mark.parametrize("band, products", [(256, 1 << 20), (2, 50)])
def test_equals_plain_audit(spark, monkeypatch, band, products):
    monkeypatch.setattr(sd, "BAND", band)
    monkeypatch.setattr(sd, "PRODUCTS", products)
    rows = made_up()
    docs = spark.createDataFrame([(i, *r, "x", 1, "y") for i, r in enumerate(rows)], DOCS)
    found = sorted(tuple(r) for r in sd.source_divergence(docs, 3, 20).collect())
    assert found == plain_audit(rows, 3, 20)


def test_shares_are_exact_for_huge_counts(spark):
    from pyspark.sql import functions as F

    n, total, terms = 7 * 10**14, 9 * 10**15 + 1, 12_345
    columns = (F.lit(x).cast("long") for x in (n, total, terms))
    assert spark.range(1).select(sd.share(*columns)).first()[0] == 1 + 10**9 * (n + 1) // (total + terms)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
