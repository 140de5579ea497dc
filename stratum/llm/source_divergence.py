"""How differently the sources of one language use its vocabulary: a chi-squared audit.

Each source's word shares are compared with those of every other source, and with the whole
language.  A share depends on a term's count alone, so sources are compared by count
levels: for every source and count there is a bitset of the terms with that count, the terms
it never uses being the complement.  Two bitsets joined by AND, and their ones counted, tell
how many terms have this pair of counts; the divergence of such a term is worked out once.

Terms are numbered by falling frequency, so a level's terms lie close together and its bitset
has few words that are not zero.  Only those are stored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.shared import written
from stratum.session import read_table

# For each byte what a term has in its place: letters in lower case and parts of longer characters; all else separates.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
HELD = 500_000
SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
WORD_BITS = 64
BLOCK_WORDS = 64
BAND = 256
PRODUCTS = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: occurrences of each term, and the documents it is in.

    Tasks count the terms of their own documents before any row is shuffled, and hand over
    what they have whenever it holds ``HELD`` terms.
    """

    def rows(counted: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in counted.items():
            head = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            columns = [pa.array(n.keys(), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()), pa.array(map(documents.get, n), pa.int64())]
            yield pa.RecordBatch.from_arrays([*head, *columns], names=["lang", "source", "term", "n", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text")), strict=True):
                terms = text.as_buffer().to_pybytes().translate(LETTERS).split()
                n, documents = counted[lang.as_py(), source.as_py()]
                held -= len(n)
                n.update(terms)
                documents.update(set(terms))
                held += len(n)
                if held > HELD:
                    yield from rows(counted)
                    counted.clear()
                    held = 0
        yield from rows(counted)

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term found ``n`` times, in parts of ``SCALE``, rounded down, plus one."""
    part = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + terms).cast("decimal(19,0)"))


def divergence(p: Column, q: Column) -> Column:
    """What one term adds to the divergence of shares ``p`` from ``q``."""
    return F.call_function("div", (p - q) * (p - q), q)


def level_bitsets(counts: DataFrame, vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, n, word, bits``: 64 terms a word, with ones for the terms counted ``n`` times; zero times too."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("term_id", F.lit(WORD_BITS)).cast("int"))
    numbered = vocabulary.select("lang", "term", F.floor(F.col("term_id") / WORD_BITS).alias("word"), bit.alias("bit"))
    keys = ["lang", "source", "word"]
    levels = counts.join(numbered, ["lang", "term"]).groupBy(*keys, "n").agg(F.bit_or("bit").alias("bits"))
    levels = written(levels, "count-levels")
    used = levels.groupBy(*keys).agg(F.bit_or("bits").alias("used"))
    every = groups.select("lang", "source").join(numbered.groupBy("lang", "word").agg(F.bit_or("bit").alias("all")), "lang")
    unused = every.join(used, keys, "left").select(*keys, F.lit(0).cast("long").alias("n"), F.col("all").bitwiseAND(F.bitwise_not(F.coalesce("used", F.lit(0)))).alias("bits"))
    return levels.unionByName(unused.where("bits != 0"))


def joint_divergence(batch: pa.RecordBatch, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Divergences ``a`` from ``b`` over the rows of one block, for all pairs of sources that belong to it.

    ``batch`` is sorted by source and word.  Rows of two sources with the same word are joined,
    their bits by AND.  The joined rows of one source with several others are made at once,
    up to ``PRODUCTS`` of them.
    """
    source, band, word, bits, p = (batch[c].to_numpy() for c in ("number", "band", "word", "bits", "p"))
    bits, order = bits.view(np.uint64), np.lexsort((source, word))
    source, band, word, bits, p = (x[order] for x in (source, band, word, bits, p))
    ends = np.searchsorted(word, word, "right")
    size = int(source.max()) + 1
    total = np.zeros((size, size), np.int64)
    after = ends - np.arange(len(word)) - 1
    begin = 0
    while begin < len(word):
        stop = max(begin + 1, int(np.searchsorted(np.cumsum(after[begin:]), PRODUCTS, "right")) + begin)
        rows = np.arange(begin, stop)
        a = np.repeat(rows, after[begin:stop])
        b = np.arange(len(a)) - np.repeat(np.cumsum(after[begin:stop]) - after[begin:stop], after[begin:stop]) + a + 1
        cells = np.bitwise_count(bits[a] & bits[b]).astype(np.int64)
        here = (cells > 0) & (source[a] != source[b])
        here &= (np.minimum(band[a], band[b]) == low) & (np.maximum(band[a], band[b]) == high)
        a, b, cells = a[here], b[here], cells[here]
        squared = (p[a] - p[b]) ** 2
        np.add.at(total, (source[a], source[b]), cells * (squared // p[b]))
        np.add.at(total, (source[b], source[a]), cells * (squared // p[a]))
        begin = stop
    a, b = np.nonzero(total)
    return a, b, total[a, b]


def pair_divergence(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: divergence of each source from each other one of its language, where it is not 0.

    A task compares the levels of at most twice ``BAND`` sources over ``BLOCK_WORDS`` words.
    """
    bands = groups.groupBy("lang").agg(F.ceil(F.count("*") / BAND).alias("bands"))
    placed = groups.join(bands, "lang").withColumn("band", F.pmod(F.xxhash64("source"), F.col("bands")).cast("int"))
    rows = levels.join(placed, ["lang", "source"]).withColumn("block", F.floor(F.col("word") / BLOCK_WORDS))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("bands") - 1).cast("int"))))
    rows = rows.withColumns({"low": F.least("band", "other"), "high": F.greatest("band", "other"), "p": share(F.col("n"), F.col("total"), F.col("terms"))})
    rows = rows.select("lang", "block", "low", "high", "band", "source", "word", "bits", "p")

    def compare(table: pa.Table) -> pa.Table:
        named = table["source"].combine_chunks().dictionary_encode()
        names, first = named.dictionary, {c: table[c][0] for c in ("lang", "low", "high")}
        batch = pa.table({"number": named.indices, **{c: table[c] for c in ("band", "word", "bits", "p")}}).combine_chunks().to_batches()[0]
        a, b, value = joint_divergence(batch, first["low"].as_py(), first["high"].as_py())
        return pa.table({"lang": pa.array([first["lang"].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value})

    parts = rows.groupBy("lang", "block", "low", "high").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms it overuses.

    A language keeps the terms in at least ``min_documents`` of its documents.  Rows of the
    part ``pair`` compare a source with each other one (``item``) over all kept terms.  Rows of
    the part ``term`` name the kept terms that a source uses more than its language does, the
    ``top_terms`` with the greatest values.  ``rank`` counts from 1 within source and part.

    A null text, lang or source is read as empty.  Sources without terms are compared as well,
    as are repeated rows, each for itself.  Other columns are ignored; an empty table gives none.
    """
    docs = docs.select("lang", "source", "text")
    counts = written(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).repartitionByRange("lang", F.desc("everywhere"), "term")
    kept = kept.sortWithinPartitions("lang", F.desc("everywhere"), "term").withColumn("term_id", F.monotonically_increasing_id())
    vocabulary = written(kept.drop("documents"), "kept-terms")
    languages = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    used = counts.join(vocabulary.select("lang", "term", "everywhere"), ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = written(groups.fillna(0, ["total", "terms", "lang_total"]), "source-totals")

    values = pair_divergence(level_bitsets(counts.drop("documents"), vocabulary, groups.where("terms > 0")), groups.where("terms > 0"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(values, ["lang", "source", "item"], "left").fillna(0, ["value"])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    terms = used.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", divergence(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.unionByName(terms)


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
