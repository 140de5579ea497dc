import random
import re

from stratum.llm.decontamination import match_documents, remove_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, spans string, match string, n_chars long"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        w = words_of(item)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == w[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def tables(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)
    return docs, spark.createDataFrame(items, "item_id long, text string")


def made_up(seed):
    """Texts over few words, so that items and documents share runs of every length."""
    rng = random.Random(seed)
    some = lambda n, k: " ".join(rng.choice("abcdef"[:k]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 6, 9, 10, 11, 14, 30]), rng.choice([2, 3, 5]))) for i in range(12) if i != 5 or seed % 2]
    texts = [some(rng.randrange(0, 120), rng.choice([2, 3, 4, 6])) for _ in range(40)]
    texts += [f"Z z. {t.upper()}; É" for _, t in items]
    return texts, [*items, (90, None), (91, " .,! "), (3, "f e d c b a f e")]


def test_equals_brute_force(spark):
    for seed in range(3):
        texts, items = made_up(seed)
        texts += [None, "", "...", "a" * 5000]
        docs, table = tables(spark, texts, items)
        expected = {i: brute_force(t, items) for i, t in enumerate(texts)}
        for group_words in (100_000, 20):
            found = match_documents(docs, table, group_words=group_words).collect()
            assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected


def test_cut_texts_match_nothing_and_others_stay(spark):
    item = " ".join(f"word{i}" for i in range(20))
    around = " ".join(f"é{i}" for i in range(40))
    texts = [around, f"{around}, {item}! {around}", item, None, ""]
    docs, table = tables(spark, texts, [(1, item)])
    left = remove_matches(docs, table)
    assert left.columns == docs.columns
    kept = {r.doc_id: r.text for r in left.collect()}
    assert kept == {0: around, 1: f"{around}, \n! {around}", 3: None, 4: ""}
    assert all(r.n_hit == 0 for r in match_documents(left, table).collect())


def test_removal_does_not_depend_on_item_groups(spark):
    items = [(k, " ".join(f"item{k}word{i}" for i in range(30))) for k in range(2)]
    items.append((2, " ".join([*items[0][1].split()[15:], *(f"more{i}" for i in range(15))])))
    around = [" ".join(f"own{k}word{i}" for i in range(40)) for k in range(3)]
    overlap = f"{items[0][1]} {items[2][1].split(' ', 15)[15]}"
    inner = items[0][1].split()
    nested = " ".join([*inner[:5], items[1][1], *inner[5:]])  # the cut brings the first item together again
    texts = [f"{around[0]} {items[0][1]} {items[1][1]}", f"{around[0]} {around[1]} {overlap} {around[2]}", " ".join([*around, nested]), around[0], None]
    docs, table = tables(spark, texts, items)
    whole, parts = ({r.doc_id: r.text for r in remove_matches(docs, table, group_words=n).collect()} for n in (100_000, 20))
    assert whole == parts
    assert set(parts) == {1, 2, 3, 4} and parts[1] == f"{around[0]} {around[1]} \n {around[2]}"


def test_empty_tables(spark):
    docs, table = tables(spark, ["a b c"], [(1, "a b c")])
    assert match_documents(docs.limit(0), table).count() == 0
    for none in (table.limit(0), table.selectExpr("item_id", "'...' as text")):
        assert [(r.n_words, r.n_hit) for r in match_documents(docs, none).collect()] == [(3, 0)]
