"""Incremental ingest of API pages with Structured Streaming.

Each arriving page is parsed on executors and its records are appended to a Parquet sink.
The sink's commit log and the checkpoint make the output exactly-once: a stopped and
restarted query resumes after the last committed batch, neither losing nor repeating pages.
There is no stop rule or fallback here; every 200 page that parses contributes its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import new_run_folder, stream_path
from stratum.sources import pages as P

OUTPUT_COLUMNS = ("page_id", "position", "attrs", "geom_x", "geom_y")


def page_records(pages: DataFrame) -> DataFrame:
    """Records of every parsed 200 page, one row per (page_id, position)."""
    parsed = P.parse_pages(pages).where(F.col("parsed"))
    records = P.explode_records(parsed.select("page_id", "records"))
    return records.select(
        "page_id",
        "position",
        P.attrs_map(F.col("attrs")).alias("attrs"),
        P.geometry_value(F.col("geometry"), "x").alias("geom_x"),
        P.geometry_value(F.col("geometry"), "y").alias("geom_y"),
    )


def start_page_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming ingest of the Parquet page files under ``source``, a folder or a path pattern.

    Returns the running ``StreamingQuery``; with ``available_now`` it processes what is there
    and stops.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (
        page_records(stream)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_pages(spark: SparkSession, source: str, output: str, checkpoint: str, schema: str, **kw) -> DataFrame:
    """Run the ingest to completion and return the staged records."""
    query = start_page_ingest(spark, source, output, checkpoint, schema, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output)


def wells_page_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the page table under ``root`` into a fresh staged-records sink."""
    folder = new_run_folder(spark, "wells-page-stream")
    schema = spark.read.parquet(f"{root}/well_pages.parquet").schema
    source = stream_path(root, "well_pages")
    return ingest_pages(spark, source, f"{folder}/records", f"{folder}/checkpoint", schema).select(*OUTPUT_COLUMNS)
