"""Monthly CSV drops to raw text rows with file name and line number.

Files are read by line, large ones by several tasks.  A quoted field may hold line breaks, so a
record can run over several lines.  Only lines with an odd number of quotes open or close such
a field: these few are numbered and paired, and the lines between two of a pair are put
together.  All other lines are records of their own and stay where they are.

Every record is kept.  One that is malformed has no fields but a ``defect``, so validation can
quarantine it and half a record never passes for a whole one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import new_run_folder

# Row ids are file_number * FILE_STRIDE + line_no, unique and in file, line order.
FILE_STRIDE = 1 << 32
# Why a record is malformed: its number of fields is wrong, or its file ends inside a quoted field.
DEFECT = "defect"
FIELD_COUNT = "wrong_field_count"
OPEN_QUOTE = "open_quote"
# Lines are numbered, and looked up in a pair of quotes, in blocks of this many.
COUNT_LINES = 1 << 16
MATCH_LINES = 64


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, file_no, line_no, line`` of every line of the text files under ``path``.

    A task knows only the position within its block of a file, so the lines are written once
    and numbered by the line counts of the blocks before theirs.
    """
    folder = new_run_folder(spark, "csv-lines")
    spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ).write.parquet(folder)
    lines = spark.read.parquet(folder)
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.dense_rank().over(Window.orderBy("_path")).alias("file_no"),
    )
    return lines.join(starts, ["_path", "_block"]).select(
        "source_file", "file_no", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
    )


def _occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def quoted_spans(lines: DataFrame) -> DataFrame:
    """``file_no, start, end``: first and last line of each record of several lines.

    ``end`` is null where the file ends inside the quoted field.  ``lines`` has the columns
    ``file_no``, ``line_no`` and ``line``.
    """
    odd = lines.where(_occurrences(F.col("line"), '"') % 2 == 1)
    odd = odd.select("file_no", "line_no", F.floor(F.col("line_no") / COUNT_LINES).alias("block"))
    blocks = odd.groupBy("file_no", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_no", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("file_no", "block").orderBy("line_no"))
    pairs = odd.join(blocks, ["file_no", "block"]).withColumn("pair", F.floor((number + 1) / 2))
    return pairs.groupBy("file_no", "pair").agg(
        F.min("line_no").alias("start"), F.when(F.count("*") == 2, F.max("line_no")).alias("end")
    ).drop("pair")


def whole_records(lines: DataFrame) -> DataFrame:
    """``row_id, source_file, line_no, record`` of every record in ``lines``, under its first line.

    ``lines`` has ``row_id, source_file, file_no, line_no, line``.  ``record`` is null where the
    file ends inside a quoted field.  Empty lines between records are left out.
    """
    spark, folder = lines.sparkSession, new_run_folder(lines.sparkSession, "csv-spans")
    quoted_spans(lines).write.parquet(folder)
    spans = spark.read.parquet(folder)
    lines = lines.withColumn("match", F.floor(F.col("line_no") / MATCH_LINES))
    matches = F.sequence(F.floor(F.col("start") / MATCH_LINES), F.floor(F.col("end") / MATCH_LINES))
    closed = spans.where("end is not null").select("file_no", "start", "end", F.explode(matches).alias("match"))
    cut_off = spans.where("end is null").select("file_no", "start")
    inside = F.col("line_no").between(F.col("start"), F.col("end"))
    on = lambda other, *keys: [lines[k] == other[k] for k in keys]

    alone = lines.join(closed, [*on(closed, "file_no", "match"), inside], "left_anti")
    alone = alone.join(cut_off, [*on(cut_off, "file_no"), F.col("line_no") >= F.col("start")], "left_anti")
    alone = alone.where("line != ''").select("row_id", "source_file", "line_no", F.col("line").alias("record"))
    parts = lines.join(closed, [*on(closed, "file_no", "match"), inside]).groupBy(lines["file_no"], "start").agg(
        F.min("row_id").alias("row_id"), F.first("source_file").alias("source_file"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
    )
    text = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    several = parts.select("row_id", "source_file", F.col("start").alias("line_no"), text.alias("record"))
    last = lines.join(cut_off, [*on(cut_off, "file_no"), F.col("line_no") == F.col("start")])
    last = last.select("row_id", "source_file", "line_no", F.lit(None).cast("string").alias("record"))
    return alone.unionByName(several).unionByName(last)


def parse_lines(lines: DataFrame, fields: Sequence[str], header: bool = True) -> DataFrame:
    """``row_id, source_file, line_no, <fields...>, defect`` for every record of CSV files given line by line.

    ``line_no`` counts from 1 in each file, and is that of the record's first line.  Quoted
    fields may hold commas, line breaks (each read as one line feed) and doubled quotes.
    """
    records = whole_records(lines).where(F.col("line_no") > (1 if header else 0))
    unquoted = F.when(F.contains("record", F.lit('"')), F.regexp_replace("record", '"[^"]*"', "")).otherwise(F.col("record"))
    defect = F.when(F.col("record").isNull(), OPEN_QUOTE).when(_occurrences(unquoted, ",") != len(fields) - 1, FIELD_COUNT)
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = records.withColumn(DEFECT, defect).withColumn(
        "_r", F.from_csv(F.when(F.col(DEFECT).isNull(), F.col("record")), schema, {"mode": "PERMISSIVE", "quote": '"', "escape": '"'})
    )
    return parsed.select("row_id", "source_file", "line_no", *[F.col(f"_r.`{f}`").alias(f) for f in fields], DEFECT)


def read_csv_drops(spark: SparkSession, path: str, fields: Sequence[str], header: bool = True) -> DataFrame:
    """Every record of the CSV files under ``path``, as ``parse_lines`` gives them."""
    row_id = F.col("file_no") * F.lit(FILE_STRIDE) + F.col("line_no")
    return parse_lines(numbered_lines(spark, path).withColumn("row_id", row_id), fields, header)
