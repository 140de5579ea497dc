"""Development indicators: API records to a mart keyed on (country, indicator, year).

Records come from many release vintages; the mart keeps, per key, the record of the latest
``last_updated`` (ties: greatest ``obs_id``), even when that vintage withdrew the value.
Records whose date is not a four-digit year are quarantined.  Analyses join the mart to the
fixed country list, which the planner broadcasts after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import numbers, text
from stratum.operators import dedupe, merge, stats
from stratum.session import new_run_folder, read_table
from stratum.sources.snapshots import SnapshotTable

KEY = ("country_id", "indicator_id", "year")
MART_COLUMNS = (
    "country_id", "indicator_id", "year", "country_name", "iso3", "indicator_name", "value", "unit",
    "obs_status", "decimal", "last_updated", "obs_id",
)
MART_SCHEMA = (
    "country_id string, indicator_id string, year int, country_name string, iso3 string, "
    "indicator_name string, value double, unit string, obs_status string, decimal int, "
    "last_updated timestamp, obs_id bigint"
)
YEAR_PATTERN = r"^[0-9]{4}$"
BAD_YEAR = "bad_year"

GDP = "EC.GDP.CUR"
POPULATION = "DM.POP.TOT"
CORRELATION_YEARS = (2015, 2023)
MIN_TREND_YEARS = 3
TOP_COUNTRIES = 10
DEFAULT_TOP_YEAR = 2023


def _year(obs: DataFrame):
    d = text.strip_text(F.col("date"))
    return F.when(d.rlike(YEAR_PATTERN), d.cast("int"))


def accepted(obs: DataFrame) -> DataFrame:
    """Records with a usable year, typed into mart columns."""
    return obs.select(
        "country_id",
        "indicator_id",
        _year(obs).alias("year"),
        "country_name",
        text.unless_blank(F.col("iso3")).alias("iso3"),
        "indicator_name",
        "value",
        text.unless_blank(F.col("unit")).alias("unit"),
        text.unless_blank(F.col("obs_status")).alias("obs_status"),
        "decimal",
        "last_updated",
        "obs_id",
    ).where(F.col("year").isNotNull())


def mart(obs: DataFrame) -> DataFrame:
    """Latest vintage per (country, indicator, year); repeated rows collapse to one."""
    order = F.struct(F.col("last_updated"), F.col("obs_id"))
    return dedupe.last_per_key(accepted(obs), list(KEY), order).select(*MART_COLUMNS)


def revisions(obs: DataFrame) -> DataFrame:
    """How later releases changed values already published, for every key with two releases or more.

    Each release counts once, by its last record, and only if that has a value.
    """
    releases = dedupe.last_per_key(accepted(obs), [*KEY, "last_updated"], F.col("obs_id")).where(F.col("value").isNotNull())
    before = F.lag("value").over(Window.partitionBy(*KEY).orderBy("last_updated"))
    found = releases.select(*KEY, "value", "last_updated", before.alias("_before")).groupBy(*KEY).agg(
        F.count("*").alias("releases"),
        F.min_by("value", "last_updated").alias("first_value"),
        F.max_by("value", "last_updated").alias("latest_value"),
        F.count_if(F.col("value") != F.col("_before")).alias("changes"),
    )
    pct = F.try_divide(F.lit(100.0) * (F.col("latest_value") - F.col("first_value")), F.col("first_value"))
    return found.where("releases >= 2").withColumn("revision_pct", pct)


def complete_series(m: DataFrame) -> DataFrame:
    """Every year from the first to the last reported one of each country and indicator.

    A year without a value lies on the straight line between the reported years around it.
    """
    following = F.lead(F.struct("year", "value")).over(Window.partitionBy("country_id", "indicator_id").orderBy("year"))
    reported = m.where(F.col("value").isNotNull()).select(*KEY, "value", following.alias("_next"))
    span = F.sequence("year", F.coalesce(F.col("_next.year") - 1, "year"))
    ahead = (F.col("_year") - F.col("year")) / (F.col("_next.year") - F.col("year"))
    missing = F.col("_year") > F.col("year")
    return reported.withColumn("_year", F.explode(span)).select(
        "country_id",
        "indicator_id",
        F.col("_year").alias("year"),
        F.when(missing, F.col("value") + (F.col("_next.value") - F.col("value")) * ahead).otherwise(F.col("value")).alias("value"),
        missing.alias("is_estimated"),
    )


def validation_rejects(obs: DataFrame) -> DataFrame:
    return obs.where(_year(obs).isNull()).select("obs_id", "date", F.lit(BAD_YEAR).alias("reason"))


def quality_rate(obs: DataFrame) -> DataFrame:
    y = _year(obs)
    counts = obs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y.isNotNull()).alias("valid"),
        F.count_if(y.isNotNull() & F.col("value").isNotNull()).alias("with_value"),
    )
    return counts.select(
        F.col("total").cast("bigint"),
        F.col("valid").cast("bigint"),
        F.col("with_value").cast("bigint"),
        numbers.safe_pct(F.col("valid"), F.col("total")).alias("quality_pct"),
    )


def member_countries(countries: DataFrame) -> DataFrame:
    return countries.where(~F.col("is_aggregate"))


def gdp_population_correlation(m: DataFrame, countries: DataFrame) -> DataFrame:
    lo, hi = CORRELATION_YEARS
    pairs = (
        m.where(F.col("year").between(lo, hi) & F.col("indicator_id").isin(GDP, POPULATION))
        .join(member_countries(countries).select("country_id"), "country_id", "left_semi")
        .groupBy("country_id", "year")
        .agg(
            F.max(F.when(F.col("indicator_id") == GDP, F.col("value"))).alias("gdp"),
            F.max(F.when(F.col("indicator_id") == POPULATION, F.col("value"))).alias("pop"),
        )
        .where(F.col("gdp").isNotNull() & F.col("pop").isNotNull())
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("country_id").alias("n_countries"),
        stats.pearson(F.col("gdp"), F.col("pop")).alias("r"),
    )


def pivot_column(indicator_id: str) -> str:
    return indicator_id.lower().replace(".", "_")


def country_year_pivot(m: DataFrame, indicator_ids: list[str]) -> DataFrame:
    """One row per (country, year), one value column per indicator id."""
    wide = m.groupBy("country_id", "year").pivot("indicator_id", indicator_ids).agg(F.max("value"))
    return wide.select("country_id", "year", *[F.col(f"`{i}`").alias(pivot_column(i)) for i in indicator_ids])


# Column order of the wide table: the headline indicators first, in this order; any other
# indicator of the dimension table follows in id order.
PIVOT_ORDER = (
    "EC.GDP.CUR", "DM.POP.TOT", "DM.POP.GRW", "EC.GDP.PCP", "EN.ELC.ACC", "EN.REN.SHR",
    "HL.LIF.EXP", "ED.PRI.ENR", "EC.INF.CPI", "EN.CO2.PCP", "LB.UNE.TOT", "WT.FRS.WDR",
)


def pivot_ids(indicators: DataFrame) -> list[str]:
    """Indicator ids of the (small, fixed) indicator dimension, which name the pivot columns."""
    ids = {r["indicator_id"] for r in indicators.select("indicator_id").distinct().collect()}
    known = [i for i in PIVOT_ORDER if i in ids]
    return known + sorted(ids - set(known))


def yoy_growth(m: DataFrame) -> DataFrame:
    w = Window.partitionBy("country_id", "indicator_id").orderBy("year")
    prev = m.select(
        "country_id", "indicator_id", "year", "value",
        F.lag("year").over(w).alias("_prev_year"),
        F.lag("value").over(w).alias("prev_value"),
    )
    return prev.where(
        F.col("value").isNotNull() & F.col("prev_value").isNotNull() & (F.col("_prev_year") == F.col("year") - 1)
    ).select(
        "country_id", "indicator_id", "year", "value", "prev_value",
        F.try_divide((F.col("value") - F.col("prev_value")) * F.lit(100.0), F.col("prev_value")).alias("growth_pct"),
    )


def coverage(m: DataFrame, countries: DataFrame) -> DataFrame:
    members = member_countries(countries)
    total = members.agg(F.count(F.lit(1)).alias("_members"))
    reporting = (
        m.where(F.col("value").isNotNull())
        .join(members.select("country_id"), "country_id", "left_semi")
        .groupBy("indicator_id", "year")
        .agg(F.count(F.lit(1)).alias("reporting"))
    )
    pairs = m.select("indicator_id", "year").distinct()
    return (
        pairs.join(reporting, ["indicator_id", "year"], "left")
        .crossJoin(F.broadcast(total))
        .select(
            "indicator_id",
            "year",
            F.coalesce(F.col("reporting"), F.lit(0)).cast("bigint").alias("reporting"),
            numbers.safe_pct(F.coalesce(F.col("reporting"), F.lit(0)), F.col("_members")).alias("pct"),
        )
    )


def top_countries(
    m: DataFrame, countries: DataFrame, indicator: str = GDP, year: int = DEFAULT_TOP_YEAR, n: int = TOP_COUNTRIES
) -> DataFrame:
    rows = (
        m.where((F.col("indicator_id") == indicator) & (F.col("year") == year) & F.col("value").isNotNull())
        .join(member_countries(countries).select("country_id", "name"), "country_id")
        .select("country_id", "name", "value")
    )
    ranked = stats.top_k(rows, [F.col("value").desc(), F.col("country_id").asc()], n)
    return ranked.select("rank", "country_id", "name", "value")


def trend_slope(m: DataFrame) -> DataFrame:
    rows = m.where(F.col("value").isNotNull()).withColumn("_x", F.col("year").cast("double"))
    # The mart holds one row per year, so counting rows counts distinct years.
    fit = rows.groupBy("country_id", "indicator_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("value", "_x").alias("slope"),
        F.regr_intercept("value", "_x").alias("intercept"),
    )
    return fit.where(F.col("n_years") >= MIN_TREND_YEARS)


def region_means(m: DataFrame, countries: DataFrame) -> DataFrame:
    joined = m.join(member_countries(countries).select("country_id", "region"), "country_id")
    return (
        joined.groupBy("region", "indicator_id", "year")
        .agg(F.count("value").alias("countries"), F.avg("value").alias("mean_value"))
        .where(F.col("countries") >= 1)
    )


def income_group_means(m: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean indicator value per income level and year over member countries reporting it."""
    joined = m.join(member_countries(countries).select("country_id", "income_level"), "country_id")
    return (
        joined.groupBy("income_level", "indicator_id", "year")
        .agg(F.count("value").alias("countries"), F.avg("value").alias("mean_value"))
        .where(F.col("countries") >= 1)
    )


# ---- API pages to records ------------------------------------------------------------

# One API record: indicator and country as {id, value}, the year as text, the value.
API_RECORD = (
    "array<struct<indicator:struct<id:string,value:string>, country:struct<id:string,value:string>, "
    "countryiso3code:string, date:string, value:double, unit:string, obs_status:string, decimal:int, "
    "lastupdated:string>>"
)
API_HEADER = "struct<page:int, pages:int, lastupdated:string>"
# Records are numbered page_no * PAGE_STRIDE + position within the page.
PAGE_STRIDE = 1 << 20


def _release_time(c: Column) -> Column:
    """A release date or time, read as UTC unless it names its own zone; NULL when malformed."""
    return F.coalesce(*[F.concat(c, F.lit(end)).try_cast("timestamp") for end in ("T00:00:00Z", "Z", "")])


def records_from_pages(pages: DataFrame, allow_partial: bool = False) -> DataFrame:
    """Observation rows from page-number API responses ``[header, [records...]]``.

    Parsing stays in the JVM: the response is split into its two parts as raw JSON text,
    then each part is read with a fixed schema.  The release date of a record is its own
    ``lastupdated`` when present, else the page header's.  A page that was not fetched, or
    holds an error message instead of the two parts, fails the job; ``allow_partial`` leaves
    such pages out.
    """
    parts = F.from_json(F.col("body"), "array<string>")
    read = F.coalesce((F.col("http_status") == 200) & (F.size(parts) == 2), F.lit(False))
    if allow_partial:
        pages = pages.where(read)
    else:
        failure = F.format_string("page %s could not be read (status %s)", F.col("page_no"), F.col("http_status"))
        pages = pages.withColumn("body", F.when(read, F.col("body")).otherwise(F.raise_error(failure)))
    ok = pages.select(
        "page_no",
        F.from_json(F.get(parts, F.lit(0)), API_HEADER).alias("_h"),
        F.from_json(F.get(parts, F.lit(1)), API_RECORD).alias("_r"),
    )
    rows = ok.select("page_no", "_h", F.posexplode("_r").alias("_pos", "_e"))
    return rows.select(
        (F.col("page_no").cast("bigint") * F.lit(PAGE_STRIDE) + F.col("_pos")).alias("obs_id"),
        F.col("page_no").cast("int").alias("page"),
        F.col("_e.indicator.id").alias("indicator_id"),
        F.col("_e.indicator.value").alias("indicator_name"),
        F.col("_e.country.id").alias("country_id"),
        F.col("_e.country.value").alias("country_name"),
        F.col("_e.countryiso3code").alias("iso3"),
        F.col("_e.date").alias("date"),
        F.col("_e.value").alias("value"),
        F.col("_e.unit").alias("unit"),
        F.col("_e.obs_status").alias("obs_status"),
        F.col("_e.decimal").alias("decimal"),
        _release_time(F.coalesce(F.col("_e.lastupdated"), F.col("_h.lastupdated"))).alias("last_updated"),
    )


def read_api(spark: SparkSession, url: str, **options) -> DataFrame:
    """Pages of a page-number API read by the ``paged_api`` source, until its last page."""
    from stratum.sources.paged_api import PagedApiSource

    spark.dataSource.register(PagedApiSource)
    reader = spark.read.format("paged_api").option("url", url)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


# ---- job ------------------------------------------------------------------------------


def load_mart(spark: SparkSession, obs: DataFrame, mart_root: str, work_folder: str) -> DataFrame:
    """Quarantine unusable years and upsert the latest vintage per key into the mart.

    Upserting keeps the newer vintage per key, so re-running changes nothing.
    """
    table = SnapshotTable(spark, mart_root)
    table.ensure(MART_SCHEMA)
    validation_rejects(obs).write.mode("errorifexists").parquet(f"{work_folder}/quarantine")
    batch = mart(obs)
    return table.update(lambda stored: merge.newer_wins(stored, batch, list(KEY), ("last_updated", "obs_id")))


# ---- (spark, root) entry points ------------------------------------------------------


def obs_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicator_obs")


def mart_of(spark: SparkSession, root: str) -> DataFrame:
    return mart(obs_of(spark, root))


def countries_of(spark: SparkSession, root: str) -> DataFrame:
    """The fixed country list; small, so it is read as is and broadcast by the planner."""
    return spark.read.parquet(f"{root.rstrip('/')}/countries.parquet")


def indicator_ingest(spark, root):
    folder = new_run_folder(spark, "indicator-mart")
    return load_mart(spark, obs_of(spark, root), f"{folder}/mart", f"{folder}/work")


def indicator_revisions(spark, root):
    return revisions(obs_of(spark, root))


def indicator_validation_rejects(spark, root):
    return validation_rejects(obs_of(spark, root))


def indicator_quality_rate(spark, root):
    return quality_rate(obs_of(spark, root))


def indicator_gdp_population_correlation(spark, root):
    return gdp_population_correlation(mart_of(spark, root), countries_of(spark, root))


def indicator_country_year_pivot(spark, root):
    ids = pivot_ids(spark.read.parquet(f"{root.rstrip('/')}/indicators.parquet"))
    return country_year_pivot(mart_of(spark, root), ids)


def indicator_yoy_growth(spark, root):
    return yoy_growth(mart_of(spark, root))


def indicator_coverage(spark, root):
    return coverage(mart_of(spark, root), countries_of(spark, root))


def indicator_top_countries(spark, root):
    return top_countries(mart_of(spark, root), countries_of(spark, root))


def indicator_trend_slope(spark, root):
    return trend_slope(mart_of(spark, root))


def indicator_income_group_means(spark, root):
    return income_group_means(mart_of(spark, root), countries_of(spark, root))


def indicator_region_means(spark, root):
    return region_means(mart_of(spark, root), countries_of(spark, root))


def indicator_complete_series(spark, root):
    return complete_series(mart_of(spark, root))
