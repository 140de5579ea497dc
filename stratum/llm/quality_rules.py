"""Quality rules: signals of each text, and lines that unrelated documents of one host share.

Only DataFrame functions are used.  Each text is read once; what is kept of it (signals and
one hash per line) is small and serves all later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.shared import join_written, written
from stratum.session import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LINE_DOCUMENTS = 10
MIN_LEFT_PERCENT = 20
MARK_BITS = 6
BAND_BITS = 4
COPY_PERCENT = 75


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, without white space around it."""
    return F.xxhash64(F.lower(_trimmed(line)))


def _range(h: Column, bits: int) -> Column:
    """The number of the range that a hash lies in, one of ``2 ** bits``."""
    return F.shiftright(h, 64 - bits)


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``marks`` and ``n_repeat_words`` from the column ``words``.

    A text whose windows are all distinct is done after counting them; only in the others
    are the windows sorted by hash, so that equal ones lie side by side.
    """
    n = F.size("words")
    windows = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    df = df.withColumn("windows", F.when(n >= WINDOW, windows))
    by_hash = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("by_hash", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), by_hash))

    def twice(x: Column, i: Column) -> Column:
        return F.coalesce(x["h"] == F.get("by_hash", i - 1)["h"], F.lit(False)) | F.coalesce(
            x["h"] == F.get("by_hash", i + 1)["h"], F.lit(False)
        )

    df = df.withColumn("starts", F.array_sort(F.transform(F.filter("by_hash", twice), lambda x: x["i"])))
    new_words = F.transform(
        "starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - p, F.lit(WINDOW))).cast("long")
    )
    covered = F.aggregate(new_words, F.lit(0).cast("long"), lambda total, x: total + x)
    df = df.withColumn("sorted", F.sort_array("windows"))
    marks = F.filter("sorted", lambda h, i: (i == 0) | (_range(h, MARK_BITS) != _range(F.get("sorted", i - 1), MARK_BITS)))
    return df.withColumns({"n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")), "marks": F.coalesce(marks, F.array(F.xxhash64("words")))})


def text_signals(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``host`` (its source), the signals, ``marks`` and ``lines``.

    ``n_repeat_words`` counts the words inside windows of five words found twice or more.
    ``marks`` are the least window hashes in each of 64 ranges, most of which near copies share.
    ``lines`` has hash and length of each line with a word.  A null or empty text has
    no words, symbols or lines; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", F.col("source").alias("host"), text.alias("text"))
    bare = _trimmed(F.col("text"))
    df = df.select(
        "*",
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: _trimmed(x) != "").alias("rows"),
    )
    df = _with_repeats(df)
    lines = F.transform("rows", lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("n")))
    return df.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        (F.size("rows") - F.size(F.array_distinct("rows"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "marks",
        lines.alias("lines"),
        F.xxhash64("text").alias("text_hash"),
    )


def copy_groups(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least of its group) of texts that are copies of others but for some words.

    ``texts`` has one row per text, with ``text_hash`` and ``marks``.  Texts whose marks agree in
    one of 16 bands of ranges are compared with the first such text.  They are linked if
    ``COPY_PERCENT`` of their marks agree, which allows for the error of an estimate of 80 %, the
    share of windows from which deduplication removes a copy.  Pages that consist mostly of
    the same lines, but have text of their own, stay apart.
    """
    band = lambda h: _range(h, BAND_BITS)
    bands = F.transform(F.array_distinct(F.transform("marks", band)), lambda b: F.xxhash64(F.filter("marks", lambda h: band(h) == b)))
    listed = texts.select(F.col("text_hash").alias("b"), F.explode(bands).alias("band"))
    first = listed.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a != last").select("band", "a")
    links = join_written(listed, written(first, "first-texts"), ["band"], "inner").where("a != b").select("a", "b").distinct()
    links = links.join(texts.select(F.col("text_hash").alias("b"), F.col("marks").alias("y")), "b")
    links = links.join(texts.select(F.col("text_hash").alias("a"), F.col("marks").alias("x")), "a")
    ranges = F.size(F.array_distinct(F.transform(F.concat("x", "y"), lambda h: _range(h, MARK_BITS))))
    alike = 100 * F.size(F.array_intersect("x", "y")) >= COPY_PERCENT * ranges
    return connected_components(links.where(alike).select("a", "b"))


def frequent_lines(signals: DataFrame, min_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Lines (``host``, ``line``) that at least ``min_documents`` unrelated documents of a host share.

    Copies and near copies of one document also share their lines, but are left to
    deduplication: each group of them counts once.  Documents without a host form one host.
    """
    place = F.xxhash64(F.coalesce("host", F.lit("")), F.col("host").isNull(), "line").alias("place")
    lines = signals.select("host", "text_hash", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    common = lines.distinct().groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_documents)
    common = written(common.select("host", "line", place), "common-lines")
    at = join_written(lines.select("text_hash", place), common.select("place"), ["place"], "left_semi")
    at = written(at.distinct(), "texts-with-common-lines")
    listed = written(at.select("text_hash").distinct(), "texts-to-group")
    texts = join_written(signals.select("text_hash", "marks"), listed, ["text_hash"], "left_semi")
    texts = written(texts.dropDuplicates(["text_hash"]), "text-marks")
    roots = copy_groups(texts).withColumnRenamed("node", "text_hash")
    groups = at.join(roots, "text_hash", "left").select("place", F.coalesce("root", "text_hash").alias("root")).distinct()
    frequent = groups.groupBy("place").agg(F.count("*").alias("groups")).where(F.col("groups") >= min_documents)
    return common.join(frequent, "place", "left_semi").select("host", "line")


def judge(docs: DataFrame, min_documents: int = LINE_DOCUMENTS, min_left_percent: int = MIN_LEFT_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Verdict on every document, and the frequent lines behind it.

    A document is rejected when its own signals fail (under ten words, or over a fifth of
    them in repeated windows), or when it is depleted: without the frequent lines less
    than ``min_left_percent`` of the characters in its lines remain.  Repeated rows and
    null ids are judged like any other row; an empty table gives an empty one.
    """
    length = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    signals = text_signals(docs).withColumns({"row": F.monotonically_increasing_id(), "length": length})
    signals = written(signals, "text-signals")
    frequent = written(frequent_lines(signals, min_documents), "frequent-lines")
    at = signals.select("row", F.coalesce("host", F.lit("")).alias("host"), F.col("host").isNull().alias("no_host"), F.explode("lines").alias("x"))
    at = at.select("row", "host", "no_host", "x.line", "x.n")
    listed = frequent.select(F.coalesce("host", F.lit("")).alias("host"), F.col("host").isNull().alias("no_host"), "line")
    removed = join_written(at, listed, ["host", "no_host", "line"], "inner")
    removed = removed.groupBy("row").agg(F.sum("n").alias("removed"), F.collect_set("line").alias("removed_lines"))
    df = signals.drop("lines", "marks").join(removed, "row", "left").drop("row")
    removed = F.coalesce("removed", F.lit(0).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    depleted = 100 * (F.col("length") - removed) < min_left_percent * F.col("length")
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        removed.alias("n_removed_chars"), "host", "text_hash", "removed_lines",
    ), frequent


def apply_rules(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and without frequent lines.

    A verdict depends on host and text alone, so decisions are joined by these.  Texts
    without such lines stay as they are, and ``n_chars`` follows the text.
    """
    key = F.xxhash64(F.coalesce("host", F.lit("")), F.col("host").isNull(), "text_hash").alias("_key")
    acted = judge(docs)[0].where("not kept or removed_lines is not null").select(key, "kept", "removed_lines")
    acted = written(acted.dropDuplicates(["_key"]).withColumnsRenamed({"kept": "_kept", "removed_lines": "_lines"}), "rule-decisions")
    own = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.xxhash64(F.coalesce("text", F.lit(""))))
    df = join_written(docs.withColumn("_key", own), acted, ["_key"], "left").where("_kept is null or _kept")
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", line_hash(x)))
    df = df.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        df = df.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return df.select(docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signals and verdict of every document."""
    return judge(read_table(spark, sf_dir, "documents"))[0].drop("host", "text_hash", "removed_lines")
