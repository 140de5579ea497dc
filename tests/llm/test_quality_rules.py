import re
from collections import defaultdict

import pytest

from stratum.llm.quality_rules import judge, text_signals

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, host int, line int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def signals_of(text):
    words = WORD.findall(text or "")
    at = defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i : i + 5])].append(i)
    covered = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


TEXTS = [
    None, "", " \n\t ", "one", "a b c d", "a b c d e", "a b c d e a b c d e", "x x x x x x x x",
    "é ü\x0bñ #|# <b>\n\n same line\nsame line\nsame line ", "p q r s t u p q r s t v q r s t v " * 300,
    "  non-breaking space &&& 100%", "a b c d e\na b c d e\nf",
]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, "r", 2, 3) for i, t, s in rows], SCHEMA)


def test_signals_equal_a_plain_count(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)]
    found = text_signals(frame(spark, rows)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == {i: signals_of(t) for i, t, _ in rows}


def prose(seed, n=30):
    return " ".join(f"w{seed}x{i * i % 97}y{i}" for i in range(n))


def test_depleted_documents_go_and_others_with_the_line_stay(spark):
    shared = " ".join(f"boilerplate{i}" for i in range(15))
    rows = [(i, f"{prose(i)}\n{shared}", "s") for i in range(12)]
    rows += [(20, shared + "\nhello", "s"), (21, shared + "\nhello", "other"), (None, shared, None)]
    kept = {r.doc_id: r.kept for r in judge(frame(spark, rows))[0].collect()}
    assert kept == {**{i: True for i in range(12)}, 20: False, 21: True, None: True}


def test_copies_are_no_frequent_lines(spark):
    rows = [(i, prose(1) + "\n" + prose(2), "s") for i in range(40)]
    verdicts, frequent = judge(frame(spark, rows))
    assert frequent.count() == 0
    assert all(r.kept for r in verdicts.collect())


def test_copies_do_not_hide_a_line_of_unrelated_documents(spark):
    shared = " ".join(f"boilerplate{i}" for i in range(15))
    rows = [(i, f"{prose(i, 60)}\n{shared}", "s") for i in range(15)]
    rows += [(100 + i, f"{prose(99, 60)}\n{shared}", "s") for i in range(60)]
    verdicts, frequent = judge(frame(spark, [*rows, (500, shared + "\nhello", "s")]))
    assert frequent.count() == 1
    assert {r.doc_id for r in verdicts.collect() if not r.kept} == {500}


def test_near_copies_count_once(spark):
    lines = [prose(k, 40) for k in range(12)]
    rows = []
    for i in range(300):  # every near copy has two words of its own
        words = "\n".join(lines).split(" ")
        words[i * 7 % len(words)] = f"own{i}"
        words[i * 31 % len(words)] = f"other{i}"
        rows.append((i, " ".join(words), "s"))
    verdicts, frequent = judge(frame(spark, rows))
    assert frequent.count() == 0
    assert all(r.kept for r in verdicts.collect())


def plain_verdicts(texts, limit=10):
    """Frequent lines and kept documents by comparing all texts of one host in full."""
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if root[i] != root[j] and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    groups = defaultdict(set)
    for i, t in enumerate(texts):
        for line in t.split("\n"):
            groups[line].add(root[i])
    frequent = {line for line, g in groups.items() if len(g) >= limit}
    left = [sum(len(x) for x in t.split("\n") if x not in frequent) / sum(map(len, t.split("\n"))) for t in texts]
    return len(frequent), {i for i, share in enumerate(left) if share >= 0.2}


@pytest.mark.parametrize("own", [8, 15, 30, 60])
def test_pages_that_are_mostly_shared_lines_equal_a_plain_count(spark, own):
    menu = "\n".join(" ".join(f"menu{k}entry{i}" for i in range(10)) for k in range(6))
    texts = [f"{menu}\n{prose(i, own)}" for i in range(60)]
    texts += [f"{menu}\n{prose(500, 60)} copy{i}" for i in range(40)]
    verdicts, frequent = judge(frame(spark, [(i, t, "s") for i, t in enumerate(texts)]))
    expected, kept = plain_verdicts(texts)
    assert expected == frequent.count() == 6
    assert {r.doc_id for r in verdicts.collect() if r.kept} == kept


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "a b", "s"), (1, "a b", "s")]])
def test_odd_tables(spark, rows):
    found = judge(frame(spark, rows))[0].collect()
    assert len(found) == len(rows) and not any(r.kept for r in found)
