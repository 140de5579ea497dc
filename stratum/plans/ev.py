"""Electric-vehicle registrations: CSV rows to a mart keyed on the vehicle id.

Raw rows arrive as text, one per CSV data line of monthly drops.  Every field is trimmed
(empty becomes NULL), the make is upper-cased, numbers and the modification time are parsed
with explicit patterns, and rows failing a rule are quarantined with their reasons.  The mart
keeps, per ``dol_vehicle_id``, the row with the latest ``modified_at`` (ties: later file,
later line), chosen by a pre-combining ``max_by`` aggregation so a hot make or vehicle never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import bins, numbers, text
from stratum.operators import merge, stats, validate
from stratum.session import new_run_folder, read_table
from stratum.sources.csv_drops import DEFECT, parse_lines, read_csv_drops
from stratum.sources.snapshots import SnapshotTable

# The CSV fields of a registration line, in file order.
CSV_FIELDS = (
    "vin_1_10", "county", "city", "state", "postal_code", "model_year", "make", "model", "ev_type",
    "cafv_eligibility", "electric_range", "base_msrp", "legislative_district", "dol_vehicle_id",
    "vehicle_location", "electric_utility", "census_tract", "modified_at",
)
RAW_SCHEMA = (
    "row_id bigint, source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in CSV_FIELDS)
)
MART_COLUMNS = (
    "dol_vehicle_id", "vin_1_10", "county", "city", "state", "postal_code", "model_year", "make",
    "model", "ev_type", "cafv_eligibility", "electric_range", "base_msrp", "legislative_district",
    "vehicle_location", "electric_utility", "census_tract", "modified_at",
)
MART_SCHEMA = (
    "dol_vehicle_id bigint, vin_1_10 string, county string, city string, state string, "
    "postal_code string, model_year int, make string, model string, ev_type string, "
    "cafv_eligibility string, electric_range int, base_msrp int, legislative_district int, "
    "vehicle_location string, electric_utility string, census_tract string, modified_at timestamp"
)
# Version order of two rows of one vehicle: later modification, then later file and line.
VERSION_ORDER = ("modified_at", "_source_file", "_line_no")
# High-water mark of the mart: the greatest ``modified_at`` loaded, in microseconds since 1970 UTC.
WATERMARK = "modified_at"
# Partitions of stored drops: the first day of the month (UTC) in which a row was modified.
DROP_MONTH = "modified_month"

MODIFIED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
MODEL_YEAR_PATTERN = r"^[0-9]{4}$"

GROWTH_START_YEAR = 2018
GROWTH_END_YEAR = 2023
RANGE_HISTOGRAM_BINS = 20
TOP_MAKES = 10
APPROX_ACCURACY = 10000


def parse_utc_timestamp(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.f]`` read as UTC whatever the session time zone; NULL otherwise.

    The text is checked against the exact pattern, then cast with an explicit zone, which
    uses Spark's built-in ISO parser (invalid dates such as Feb 30 give NULL).
    """
    return F.when(c.rlike(MODIFIED_AT_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def utc_month(c: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")), "month")


def parse_rows(raw: DataFrame) -> DataFrame:
    """Typed registration rows with their rejection reasons (empty when valid).

    A malformed record (one with a ``defect``, if there is such a column) has that as its only reason.
    """
    t = {c: text.blank_to_null(F.col(c)) for c in CSV_FIELDS}
    defect = [DEFECT] if DEFECT in raw.columns else []
    trimmed = raw.select("row_id", "source_file", "line_no", *[t[c].alias(c) for c in CSV_FIELDS], *defect)
    vid = numbers.parse_integer(F.col("dol_vehicle_id"))
    modified = parse_utc_timestamp(F.col("modified_at"))
    year = F.when(F.col("model_year").rlike(MODEL_YEAR_PATTERN), F.col("model_year").cast("int"))
    rng = numbers.parse_integer(F.col("electric_range"), numbers.UNSIGNED_PATTERN, "int")
    msrp = numbers.parse_integer(F.col("base_msrp"), numbers.UNSIGNED_PATTERN, "int")
    rules = [
        ("bad_vehicle_id", vid.isNull()),
        ("bad_modified_at", modified.isNull()),
        ("bad_model_year", year.isNull()),
        ("bad_electric_range", F.col("electric_range").isNotNull() & rng.isNull()),
        ("bad_base_msrp", F.col("base_msrp").isNotNull() & msrp.isNull()),
    ]
    reasons = validate.reasons(rules)
    if defect:
        reasons = F.when(F.col(DEFECT).isNotNull(), F.array(DEFECT)).otherwise(reasons)
    typed = trimmed.select(
        "row_id",
        F.col("source_file").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
        vid.alias("dol_vehicle_id"),
        "vin_1_10", "county", "city", "state", "postal_code",
        year.alias("model_year"),
        F.upper(F.col("make")).alias("make"),
        "model", "ev_type", "cafv_eligibility",
        rng.alias("electric_range"),
        msrp.alias("base_msrp"),
        numbers.parse_integer(F.col("legislative_district"), type_="int").alias("legislative_district"),
        "vehicle_location", "electric_utility", "census_tract",
        modified.alias("modified_at"),
        reasons.alias("reasons"),
    )
    return typed


def latest_per_vehicle(parsed: DataFrame, columns=MART_COLUMNS) -> DataFrame:
    """One row per vehicle: its accepted row with the greatest (modified_at, source_file, line_no).

    Rejected rows get a NULL ordering, which ``max_by`` skips, so no filter is needed ahead
    of the aggregation (a filter there would evaluate every parsing rule a second time).
    Only ``columns`` are carried through the shuffle: the optimizer cannot prune fields of
    the picked struct, so a panel asks for the columns it uses and the scan reads no more.
    """
    payload = [c for c in (*columns, "_source_file", "_line_no") if c != "dol_vehicle_id"]
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    if "reasons" in parsed.columns:
        order = F.when(F.size("reasons") == 0, order)
    picked = parsed.groupBy("dol_vehicle_id").agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select(
        "dol_vehicle_id", *[F.col("_row")[c].alias(c) for c in payload]
    )


def mart(raw: DataFrame, columns=MART_COLUMNS) -> DataFrame:
    """The EV mart (one row per vehicle), restricted to ``columns``."""
    cols = ["dol_vehicle_id", *[c for c in columns if c != "dol_vehicle_id"]]
    return latest_per_vehicle(parse_rows(raw), cols).select(*[c for c in MART_COLUMNS if c in cols])


def validation_rejects(raw: DataFrame) -> DataFrame:
    parsed = parse_rows(raw)
    return parsed.where(F.size("reasons") > 0).select(
        "row_id", F.col("_source_file").alias("source_file"), F.col("_line_no").alias("line_no"), "reasons"
    )


def quality_rate(raw: DataFrame) -> DataFrame:
    parsed = parse_rows(raw)
    counts = parsed.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.size("reasons") > 0).alias("rejected"))
    vehicles = mart(raw, ()).agg(F.count(F.lit(1)).alias("vehicles"))
    return counts.crossJoin(vehicles).select(
        F.col("total").cast("bigint"),
        F.col("rejected").cast("bigint"),
        (F.col("total") - F.col("rejected")).cast("bigint").alias("valid"),
        F.col("vehicles").cast("bigint"),
        numbers.safe_pct(F.col("total") - F.col("rejected"), F.col("total")).alias("quality_pct"),
    )


def field_availability(raw: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    agg = raw.agg(
        *[F.try_divide(F.count(text.blank_to_null(F.col(c))) * F.lit(100.0), total).alias(f"_p{i}") for i, c in enumerate(CSV_FIELDS)]
    )
    entries = [
        F.struct(F.lit(c).alias("field"), F.lit(i + 1).alias("field_order"), F.col(f"_p{i}").alias("pct"))
        for i, c in enumerate(CSV_FIELDS)
    ]
    out = agg.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return out.select("field", "field_order", "pct", bins.grade(F.col("pct")).alias("grade"))


def adoption_growth(m: DataFrame, start: int = GROWTH_START_YEAR, end: int = GROWTH_END_YEAR) -> DataFrame:
    counts = m.agg(
        F.count_if(F.col("model_year") == start).alias("start_count"),
        F.count_if(F.col("model_year") == end).alias("end_count"),
    )
    return counts.select(
        F.lit(start).cast("int").alias("start_year"),
        F.lit(end).cast("int").alias("end_year"),
        F.col("start_count").cast("bigint"),
        F.col("end_count").cast("bigint"),
        F.try_divide(
            (F.col("end_count") - F.col("start_count")).cast("double") * F.lit(100.0), F.col("start_count").cast("double")
        ).alias("growth_pct"),
    )


def researched(m: DataFrame) -> DataFrame:
    """Vehicles with a researched range (0 means not researched)."""
    return m.where(F.col("electric_range") > 0)


def range_by_model_year(m: DataFrame) -> DataFrame:
    return (
        researched(m)
        .where(F.col("model_year").isNotNull())
        .groupBy("model_year")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("electric_range").cast("double")).alias("mean_range"))
    )


def make_model_ranges(m: DataFrame) -> DataFrame:
    """Mean and median range of each make and model over vehicles with a researched range."""
    return (
        researched(m)
        .where(F.col("make").isNotNull() & F.col("model").isNotNull())
        .groupBy("make", "model")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("electric_range").cast("double")).alias("mean_range"),
            F.median("electric_range").alias("median_range"),
        )
    )


def top_makes(m: DataFrame, n: int = TOP_MAKES) -> DataFrame:
    counts = stats.group_counts(m, "make", "vehicles")
    return stats.top_k(counts, [F.col("vehicles").desc(), F.col("make").asc()], n)


def county_share(m: DataFrame) -> DataFrame:
    return stats.shares(m, "county", "vehicles")


# Several serving utilities are joined into one field by this separator.
UTILITY_SEPARATOR = r"\|\|"


def utility_share(m: DataFrame) -> DataFrame:
    """Vehicles served per electric utility (a vehicle counts once for each of its
    utilities) and the percent of vehicles with a utility that each one serves."""
    names = F.array_distinct(
        F.transform(F.split("electric_utility", UTILITY_SEPARATOR), lambda u: text.blank_to_null(u))
    )
    served = m.where(F.col("electric_utility").isNotNull()).select(F.explode(names).alias("utility"))
    # Each vehicle lists a utility at most once, so a plain (map-side combined) count suffices.
    counts = served.where(F.col("utility").isNotNull()).groupBy("utility").agg(F.count(F.lit(1)).alias("vehicles"))
    total = m.where(F.col("electric_utility").isNotNull()).agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "utility", "vehicles", (F.col("vehicles") * F.lit(100.0) / F.col("_total")).alias("pct")
    )


def type_by_model_year(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("model_year").isNotNull() & F.col("ev_type").isNotNull())
        .groupBy("model_year", "ev_type")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )


def range_histogram(m: DataFrame) -> DataFrame:
    return stats.equal_width_histogram(researched(m), "electric_range", RANGE_HISTOGRAM_BINS, "vehicles")


def range_quantiles_approx(m: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("electric_range").cast("double"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        researched(m)
        .where(F.col("make").isNotNull())
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("make", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ---- jobs -----------------------------------------------------------------------------


def load_mart(spark: SparkSession, raw: DataFrame, mart_root: str, work_folder: str) -> DataFrame:
    """Quarantine rejected rows and upsert the latest version of each vehicle into the mart.

    Re-running with the same rows changes nothing: the newer version always wins.
    """
    table = SnapshotTable(spark, mart_root)
    table.ensure(MART_SCHEMA)
    parsed_path = f"{work_folder}/parsed"
    parse_rows(raw).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parsed.where(F.size("reasons") > 0).select(
        "row_id", F.col("_source_file").alias("source_file"), F.col("_line_no").alias("line_no"), "reasons"
    ).write.mode("errorifexists").parquet(f"{work_folder}/quarantine")
    accepted = parsed.where(F.size("reasons") == 0)
    watermark = accepted.agg(F.max(F.unix_micros("modified_at")).alias("w")).first()["w"]
    result = upsert_versions(table, latest_per_vehicle(parsed))
    if watermark is not None:
        table.raise_mark(WATERMARK, watermark)
    return result.select(*MART_COLUMNS)


def upsert_versions(table: SnapshotTable, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored mart and publish it: per vehicle the newer version wins."""

    def change(stored: DataFrame) -> DataFrame:
        if "_source_file" not in stored.columns:
            stored = stored.select(
                *MART_COLUMNS, F.lit(None).cast("string").alias("_source_file"), F.lit(None).cast("bigint").alias("_line_no")
            )
        merged = merge.newer_wins(stored, batch.select(*stored.columns), ["dol_vehicle_id"], VERSION_ORDER)
        return merged.select(*MART_COLUMNS, "_source_file", "_line_no")

    return table.update(change)


def load_csv_drops(spark: SparkSession, path: str, mart_root: str, work_folder: str) -> DataFrame:
    """Read the CSV drop files under ``path`` (fixed text schema, malformed records kept) and
    load them like the raw rows: quarantine rejects, upsert the newest version per vehicle."""
    return load_mart(spark, read_csv_drops(spark, path, CSV_FIELDS), mart_root, work_folder)


def store_drops(raw: DataFrame, folder: str) -> DataFrame:
    """Append raw rows to the drops stored in ``folder``, by month of modification; return all stored rows.

    Later loads then skip the months before their watermark.  Rows without a usable
    modification time have a partition of their own.
    """
    month = utc_month(parse_utc_timestamp(text.blank_to_null(F.col("modified_at"))))
    dated = raw.withColumn(DROP_MONTH, month)
    dated.hint("rebalance", DROP_MONTH).write.mode("append").partitionBy(DROP_MONTH).parquet(folder)
    return raw.sparkSession.read.schema(dated.schema).parquet(folder)


def modified_since(raw: DataFrame, since: int) -> DataFrame:
    """Rows modified after ``since`` (microseconds since 1970 UTC), or at no usable time.

    Of stored drops only the months from then on are read.
    """
    modified = parse_utc_timestamp(text.blank_to_null(F.col("modified_at")))
    rows = raw.where(modified.isNull() | (F.unix_micros(modified) > since))
    if DROP_MONTH not in raw.columns:
        return rows
    month = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=since)).date().replace(day=1)
    return rows.where(F.col(DROP_MONTH).isNull() | (F.col(DROP_MONTH) >= F.lit(month)))


def incremental_load(
    spark: SparkSession, raw: DataFrame, mart_root: str, work_folder: str
) -> DataFrame:
    """Load only rows modified after the stored watermark, then advance the watermark.

    Rows without a usable modification time belong to no earlier load for certain, so every
    load takes them along and quarantines them.  ``raw`` may be stored drops (``store_drops``).
    """
    since = SnapshotTable(spark, mart_root).mark(WATERMARK)
    return load_mart(spark, raw if since is None else modified_since(raw, since), mart_root, work_folder)


# ---- (spark, root) entry points ------------------------------------------------------


def raw_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ev_rows")


def mart_of(spark: SparkSession, root: str, columns=MART_COLUMNS) -> DataFrame:
    return mart(raw_of(spark, root), columns)


def ev_csv_ingest(spark, root):
    """Load the EV rows into a fresh snapshot mart and return it."""
    folder = new_run_folder(spark, "ev-mart")
    return load_mart(spark, raw_of(spark, root), f"{folder}/mart", f"{folder}/work")


def ev_csv_drop_refresh(spark, root):
    """Load CSV files kept line by line into a fresh snapshot mart and return it."""
    folder = new_run_folder(spark, "ev-drops")
    lines = read_table(spark, root, "ev_csv_lines")
    lines = lines.select(F.col("line_id").alias("row_id"), "source_file", F.col("source_file").alias("file_no"), "line_no", F.col("text").alias("line"))
    return load_mart(spark, parse_lines(lines, CSV_FIELDS), f"{folder}/mart", f"{folder}/work")


def ev_validation_rejects(spark, root):
    return validation_rejects(raw_of(spark, root))


def ev_quality_rate(spark, root):
    return quality_rate(raw_of(spark, root))


def ev_field_availability(spark, root):
    return field_availability(raw_of(spark, root))


def ev_adoption_growth(spark, root):
    return adoption_growth(mart_of(spark, root, ("model_year",)))


def ev_range_by_model_year(spark, root):
    return range_by_model_year(mart_of(spark, root, ("model_year", "electric_range")))


def ev_make_model_ranges(spark, root):
    return make_model_ranges(mart_of(spark, root, ("make", "model", "electric_range")))


def ev_top_makes(spark, root):
    return top_makes(mart_of(spark, root, ("make",)))


def ev_county_share(spark, root):
    return county_share(mart_of(spark, root, ("county",)))


def ev_type_by_model_year(spark, root):
    return type_by_model_year(mart_of(spark, root, ("model_year", "ev_type")))


def ev_utility_share(spark, root):
    return utility_share(mart_of(spark, root, ("electric_utility",)))


def ev_range_histogram(spark, root):
    return range_histogram(mart_of(spark, root, ("electric_range",)))


def ev_range_quantiles_approx(spark, root):
    return range_quantiles_approx(mart_of(spark, root, ("make", "electric_range")))


def ev_incremental_load(spark, root, watermark: dt.datetime | None = None):
    """Base load up to a watermark, then an incremental load of the rest from drops stored by month; returns the mart.

    The default watermark splits the rows at the median modification time, so both loads
    carry real work; the result equals a full load for any watermark.
    """
    folder = new_run_folder(spark, "ev-incremental")
    raw = store_drops(raw_of(spark, root), f"{folder}/drops")
    mart_root, work = f"{folder}/mart", f"{folder}/work"
    modified = parse_utc_timestamp(text.blank_to_null(F.col("modified_at")))
    if watermark is None:
        watermark = raw.select(modified.alias("m")).agg(F.percentile_approx("m", 0.5)).first()[0]
    base = raw.where(modified <= F.lit(watermark)) if watermark is not None else raw.limit(0)
    load_mart(spark, base, mart_root, f"{work}/base")
    return incremental_load(spark, raw, mart_root, f"{work}/increment")
