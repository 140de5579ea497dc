import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stratum.llm.packing import WordTokenizer, cut_pieces, fill_bins, pack
from stratum.llm.words import slices

DOCS = "doc_id long, text string, length string, piece string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up(n):
    rng = random.Random(4)
    letters = "abcXYZ éÉßñ'’.,!?-0123\n\t   ́🙂漢字</>|\x00ΣİI"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(n)]


def test_pieces_are_the_tokenizers_ids(spark, vocabulary):
    texts = [None, "", " \n ", "word " * 9000, "don't STOP", "ένας ΆΣ", *made_up(300)]
    texts += texts[3:20]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = set()
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r) for r in cut_pieces(docs, vocabulary).collect()} == expected


def test_many_texts_are_tokenised_in_little_memory(vocabulary):
    rng = random.Random(5)
    texts = pa.array([" ".join(f"w{rng.randrange(50_000)}" for _ in range(600)) for _ in range(1000)])
    known = WordTokenizer(vocabulary)
    tracemalloc.start()
    try:
        for begin, end in slices(texts):
            known.encode(texts.slice(begin, end - begin))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 3_500_000 and peak < 50_000_000


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(7)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 30))) for _ in range(3000)]
    pieces = spark.createDataFrame([(1, n, None) for n in lengths], "doc_id int, length long, extra string")
    found = pack(pieces, capacity=100, group_pieces=1000).collect()
    assert sorted(r.length for r in found) == sorted(lengths)
    bins = {}
    for r in found:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for at in bins.values():
        ends = 0
        for offset, length in sorted(at):
            assert offset == ends
            ends += length
        assert ends <= 100
    assert len(bins) <= -(-sum(lengths) // 100) + 4


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit needs four bins of ten
    assert fill_bins(lengths, 10).max() == 2
    rng = random.Random(1)
    for _ in range(200):
        lengths = np.array([rng.randrange(1, 12) for _ in range(rng.randrange(1, 30))])
        bins = fill_bins(lengths, 12)
        assert np.bincount(bins, lengths).max() <= 12 and set(bins) == set(range(bins.max() + 1))


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id int, length long")).count() == 0
