"""Development indicators from raw API responses, without the gaps of broken fetches.

A fetch reads one indicator page by page.  It counts only as a whole: if a page never came
through, all its records are left out and the missing pages are reported, so the mart never
mixes a release with holes into complete ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import text
from stratum.operators import dedupe, merge
from stratum.plans import indicators
from stratum.session import new_run_folder, read_table
from stratum.sources.snapshots import SnapshotTable

MART_COLUMNS = (*indicators.MART_COLUMNS[:-1], "run_id")
# Of several records for one key the mart keeps the greatest by these.
VERSION = ("last_updated", "run_id", "_page", "_page_id", "_position")
MART_SCHEMA = (
    "country_id string, indicator_id string, year int, country_name string, iso3 string, indicator_name string, "
    "value double, unit string, obs_status string, decimal int, last_updated date, run_id bigint, "
    "_page int, _page_id bigint, _position int"
)


def good_responses(pages: DataFrame) -> DataFrame:
    """``run_id, page, page_id, header, records`` of every response with a header and a list of records."""
    parts = F.from_json("body", "array<string>")
    header, records = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    good = (F.col("http_status") == 200) & (F.size(parts) == 2) & header.startswith("{") & records.startswith("[")
    return pages.where(good).select(
        "run_id", "page", "page_id",
        F.from_json(header, indicators.API_HEADER).alias("header"),
        F.from_json(records, indicators.API_RECORD).alias("records"),
    )


def fetch_report(pages: DataFrame, good: DataFrame) -> DataFrame:
    """Per fetch the pages it should have, and those ``missing``; null where no good response tells how many."""
    got = good.groupBy("run_id").agg(F.max("header.pages").alias("pages"), F.collect_set("page").alias("_got"))
    wanted = F.when(F.col("pages") > 0, F.sequence(F.lit(1), F.col("pages"))).when(F.col("pages") <= 0, F.array().cast("array<int>"))
    runs = pages.select("run_id").distinct().join(got, "run_id", "left")
    return runs.select("run_id", "pages", F.array_except(wanted, F.col("_got")).alias("missing"))


def fetched_records(good: DataFrame, report: DataFrame) -> DataFrame:
    """Records of all complete fetches in mart columns, with the text of their date."""
    complete = report.where(F.size("missing") == 0).select("run_id")
    rows = good.join(complete, "run_id", "left_semi").select("*", F.posexplode("records").alias("_position", "r"))
    year = text.strip_text(F.col("r.date"))
    return rows.select(
        F.col("r.country.id").alias("country_id"),
        F.col("r.indicator.id").alias("indicator_id"),
        F.when(year.rlike(indicators.YEAR_PATTERN), year.cast("int")).alias("year"),
        F.col("r.country.value").alias("country_name"),
        text.unless_blank(F.col("r.countryiso3code")).alias("iso3"),
        F.col("r.indicator.value").alias("indicator_name"),
        F.col("r.value").alias("value"),
        text.unless_blank(F.col("r.unit")).alias("unit"),
        text.unless_blank(F.col("r.obs_status")).alias("obs_status"),
        F.col("r.decimal").alias("decimal"),
        F.col("header.lastupdated").try_cast("date").alias("last_updated"),
        "run_id",
        F.col("page").cast("int").alias("_page"),
        F.col("page_id").alias("_page_id"),
        "_position",
        F.col("r.date").alias("date"),
    )


def load_fetches(spark: SparkSession, pages: DataFrame, mart_root: str, work_folder: str) -> DataFrame:
    """Upsert the records of all complete fetches in ``pages`` into the mart; return the mart.

    Writes, under ``work_folder``, the fetches that lack a page and the records without a usable
    year.  Loading the same pages again changes nothing.
    """
    table = SnapshotTable(spark, mart_root)
    table.ensure(MART_SCHEMA)
    good_responses(pages).write.parquet(f"{work_folder}/responses")
    good = spark.read.parquet(f"{work_folder}/responses")
    fetch_report(pages, good).write.parquet(f"{work_folder}/fetches")
    report = spark.read.parquet(f"{work_folder}/fetches")
    report.where("missing is null or size(missing) > 0").write.parquet(f"{work_folder}/incomplete_fetches")
    records = fetched_records(good, report)
    rejects = records.where("year is null").select("run_id", F.col("_page_id").alias("page_id"), F.col("_position").alias("position"), "date", F.lit(indicators.BAD_YEAR).alias("reason"))
    rejects.write.parquet(f"{work_folder}/quarantine")
    batch = dedupe.last_per_key(records.where("year is not null").drop("date"), list(indicators.KEY), F.struct(*VERSION))
    return table.update(lambda stored: merge.newer_wins(stored, batch.select(*stored.columns), list(indicators.KEY), VERSION)).select(*MART_COLUMNS)


def indicator_api_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load all kept API responses into a fresh mart and return it."""
    folder = new_run_folder(spark, "indicator-fetches")
    return load_fetches(spark, read_table(spark, root, "indicator_pages"), f"{folder}/mart", f"{folder}/work")
