"""Keeping the EV mart current from a stream of registration rows.

Each micro-batch is parsed and validated like a batch load; rejected rows are written to a
quarantine folder of this stream and batch (once, if the batch is replayed), and accepted rows are
reduced to the newest version per vehicle and merged so that a stored row is replaced only
by a strictly newer (modified_at, source_file, line_no).  The merge is idempotent, so a
batch replayed after a restart changes nothing, and a second stream can feed the same mart.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import ev
from stratum.session import new_run_folder, stream_path
from stratum.sources.snapshots import SnapshotTable


def upsert_batch(spark: SparkSession, mart_root: str, quarantine_root: str, checkpoint: str):
    """The ``foreachBatch`` function that merges one micro-batch into the mart.

    Every stream counts its batches from 0, so its rejects lie under the id in its checkpoint.
    """
    table = SnapshotTable(spark, mart_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.ensure(ev.MART_SCHEMA)
        parsed = ev.parse_rows(batch)
        # A replayed batch has the same rows; its quarantine is written once, never replaced.
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]
        done = f"{quarantine_root}/stream={stream}/batch={batch_id}"
        if not table.path_exists(f"{done}/_SUCCESS"):
            parsed.where(F.size("reasons") > 0).select(
                "row_id", F.col("_source_file").alias("source_file"), F.col("_line_no").alias("line_no"), "reasons"
            ).write.mode("errorifexists").parquet(done if not table.path_exists(done) else f"{done}-{uuid.uuid4().hex[:8]}")
        ev.upsert_versions(table, ev.latest_per_vehicle(parsed))

    return apply


def start_upsert_stream(
    spark: SparkSession,
    source: str,
    mart_root: str,
    quarantine_root: str,
    checkpoint: str,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream of raw rows under ``source``, a folder or a path pattern: Parquet
    raw-row tables, or CSV drops read with the fixed text schema (the file name is the row's
    source; line numbers are not known to a streaming CSV reader)."""
    csv = source_format == "csv"
    schema = ", ".join(f"{c} string" for c in ev.CSV_FIELDS) if csv else ev.RAW_SCHEMA
    reader = spark.readStream.schema(schema)
    if csv:
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.format(source_format).load(source)
    if csv:
        stream = stream.select(
            F.lit(None).cast("bigint").alias("row_id"),
            F.col("_metadata.file_name").alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            *ev.CSV_FIELDS,
        )
    writer = (
        stream.writeStream.foreachBatch(upsert_batch(spark, mart_root, quarantine_root, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_upsert_stream(spark: SparkSession, source: str, mart_root: str, quarantine_root: str, checkpoint: str, **kw) -> DataFrame:
    query = start_upsert_stream(spark, source, mart_root, quarantine_root, checkpoint, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return SnapshotTable(spark, mart_root).read().select(*ev.MART_COLUMNS)


def ev_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the EV rows under ``root`` into a fresh mart and return the mart."""
    folder = new_run_folder(spark, "ev-stream")
    return run_upsert_stream(
        spark, stream_path(root, "ev_rows"), f"{folder}/mart", f"{folder}/quarantine", f"{folder}/checkpoint"
    )
