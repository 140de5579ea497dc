"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept, and leaves a table behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.decontamination import remove_matches
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.packing import cut_pieces, pack
from stratum.llm.quality_rules import apply_rules
from stratum.llm.shared import join_written, written
from stratum.llm.toxicity import learn_toxicity, score_toxicity
from stratum.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a host's documents share."""
    return apply_rules(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    index = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.withColumn("_whole", F.col("text")), index)
    return scored.where("predicted = 0").withColumnRenamed("_whole", "text").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by id and text; of rows that repeat both, one stays.
    """
    marks = near_duplicates(docs).select(_key("text_hash").alias("_key"), "stays")
    keys = written(marks.groupBy("_key").agg(F.count("*").alias("n"), F.max("stays").alias("stays")), "group-marks")
    docs = docs.withColumn("_key", _key(F.xxhash64("text")))
    odd = written(keys.where("n > 1 or not stays").select("_key", "stays"), "rows-to-drop")
    once = join_written(docs, odd, ["_key"], "left_anti")
    repeated = join_written(docs, odd.where("stays"), ["_key"], "left_semi").dropDuplicates(["_key"])
    return once.unionByName(repeated).drop("_key")


def _key(text_hash):
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text_hash)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark items out of the documents."""
    cleaned = remove_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of fixed capacity."""
    return pack(cut_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicate_groups),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace('_', '-')}")
    return docs
