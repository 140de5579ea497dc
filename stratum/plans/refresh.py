"""End-to-end refresh jobs: staging, marts and reports in one Spark application.

Stages run in order and any failure propagates (nothing is swallowed).  The three data sets
are independent, so their chains are submitted from separate threads and Spark runs their
jobs side by side.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import ev, indicators, staging, wells, wells_reports
from stratum.session import new_run_folder, read_table
from stratum.sources import pages as P
from stratum.sources.csv_drops import read_csv_drops
from stratum.sources.snapshots import SnapshotTable

STAGES = ("staging", "mart", "reports")
SUMMARY_SCHEMA = "dataset string, stage string, status string, rows bigint, location string"


class StageError(RuntimeError):
    """A refresh stage failed; later stages did not run."""


def _row_count(df: DataFrame) -> int:
    return df.count()


def refresh_wells(
    spark: SparkSession,
    pages: DataFrame | None,
    warehouse: str,
    stage: str | None = None,
    initial_mart: DataFrame | None = None,
    allow_partial: bool = False,
    run_time: dt.datetime | None = None,
) -> list[tuple]:
    """Run the wells stages in order (or the one named ``stage``) under ``warehouse``.

    ``warehouse`` holds the staging and mart snapshot tables and one folder per run for
    work tables and reports.  A stage that needs an earlier stage's output reads the last
    published snapshot of it.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")
    stamp = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run = f"{warehouse}/runs/{stamp:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_root, mart_root = f"{warehouse}/staging", f"{warehouse}/mart"
    done = []
    todo = STAGES if stage is None else (stage,)
    try:
        for name in todo:
            if name == "staging":
                if pages is None:
                    raise StageError("the staging stage needs pages")
                staged = P.refresh_staging(
                    spark, pages, staging_root, f"{run}/staging", staging.WELLS_SOURCE,
                    staging.WELLS_SOURCE_URL, stamp, allow_partial,
                )
                done.append(("wells", name, "ok", _row_count(staged), staging_root))
            elif name == "mart":
                docs = SnapshotTable(spark, staging_root).read()
                mart = wells.refresh_mart(spark, docs, mart_root, f"{run}/mart", stamp, initial_mart)
                done.append(("wells", name, "ok", _row_count(mart), mart_root))
            else:
                mart = SnapshotTable(spark, mart_root).read()
                index = wells_reports.write_reports(mart, f"{run}/reports")
                done.append(("wells", name, "ok", _row_count(index), f"{run}/reports"))
    except Exception as exc:
        raise StageError(f"wells refresh failed at stage {name!r}: {exc}") from exc
    return done


def refresh_indicators(spark: SparkSession, obs: DataFrame, warehouse: str) -> list[tuple]:
    root = f"{warehouse}/indicator_mart"
    mart = indicators.load_mart(spark, obs, root, new_run_folder(spark, "indicator-load"))
    return [("indicators", "mart", "ok", _row_count(mart), root)]


def refresh_ev(spark: SparkSession, raw: DataFrame, warehouse: str) -> list[tuple]:
    root = f"{warehouse}/ev_mart"
    mart = ev.incremental_load(spark, raw, root, new_run_folder(spark, "ev-load"))
    return [("ev", "mart", "ok", _row_count(mart), root)]


def refresh_all(
    spark: SparkSession,
    warehouse: str,
    pages: DataFrame,
    obs: DataFrame,
    ev_raw: DataFrame,
    initial_wells_mart: DataFrame | None = None,
    allow_partial: bool = False,
) -> DataFrame:
    """Refresh the three data sets side by side, each from its input to its last table; return a summary."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [
            pool.submit(refresh_wells, spark, pages, f"{warehouse}/wells", None, initial_wells_mart, allow_partial),
            pool.submit(refresh_indicators, spark, obs, warehouse),
            pool.submit(refresh_ev, spark, ev_raw, warehouse),
        ]
        rows = [r for f in futures for r in f.result()]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def fetch_and_refresh(
    spark: SparkSession,
    warehouse: str,
    wells_xml_url: str,
    wells_json_url: str,
    indicator_url: str,
    ev_csv_path: str,
    run_id: int = 1,
    wells_options: dict | None = None,
    indicator_options: dict | None = None,
    allow_partial: bool = False,
) -> DataFrame:
    """Fetch the wells service, the indicator API and the CSV drops, and refresh everything from them.

    ``wells_options`` go to ``staging.fetch_run_pages``, ``indicator_options`` to the paged API
    source.  Fetched pages are written before they are used, so no page is requested twice.
    """
    pages = staging.fetch_run_pages(spark, run_id, wells_xml_url, wells_json_url, **(wells_options or {}))
    fetched = indicators.read_api(spark, indicator_url, **(indicator_options or {}))
    folder = new_run_folder(spark, "indicator-pages")
    fetched.write.parquet(folder)
    obs = indicators.records_from_pages(spark.read.schema(fetched.schema).parquet(folder), allow_partial)
    ev_raw = read_csv_drops(spark, ev_csv_path, ev.CSV_FIELDS)
    return refresh_all(spark, warehouse, pages, obs, ev_raw, allow_partial=allow_partial)


def row_counts(docs: DataFrame, wells_mart: DataFrame, obs: DataFrame, ev_raw: DataFrame) -> DataFrame:
    """Rows of each loaded table, computed as one union of counts."""
    parts = [
        docs.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("well_docs").alias("dataset"), "rows"),
        wells_mart.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("well_mart").alias("dataset"), "rows"),
        indicators.mart(obs).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("indicator_mart").alias("dataset"), "rows"),
        ev.mart(ev_raw, ("dol_vehicle_id",)).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ev_mart").alias("dataset"), "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", F.col("rows").cast("bigint"))


# ---- (spark, root) entry points ------------------------------------------------------


def wells_full_refresh(spark, root):
    """Stage the given pages, merge them into a copy of the given mart, write the reports.

    Runs whose pages end in an error stage what was read before it.
    """
    warehouse = new_run_folder(spark, "wells-refresh")
    rows = refresh_wells(
        spark, read_table(spark, root, "well_pages"), warehouse,
        initial_mart=read_table(spark, root, "well_mart"), allow_partial=True,
    )
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def all_datasets_refresh(spark, root):
    warehouse = new_run_folder(spark, "all-refresh")
    return refresh_all(
        spark,
        warehouse,
        read_table(spark, root, "well_pages"),
        read_table(spark, root, "indicator_obs"),
        read_table(spark, root, "ev_rows"),
        initial_wells_mart=read_table(spark, root, "well_mart"),
        allow_partial=True,
    )


def dataset_row_counts(spark, root):
    return row_counts(
        read_table(spark, root, "well_docs"),
        read_table(spark, root, "well_mart"),
        read_table(spark, root, "indicator_obs"),
        read_table(spark, root, "ev_rows"),
    )
