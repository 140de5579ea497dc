"""Report panels over the wells mart: counts, shares, histograms, box plots, trends.

Each panel is a lazy aggregate over one prepared frame; only the small results reach the
driver.  Table-wide cut-offs (95th percentiles, min/max) are one-row aggregates joined back
as broadcasts; rankings are taken on aggregated or limited results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import bins, fmt
from stratum.operators import stats
from stratum.session import new_run_folder, read_table

# Percentile used to trim yields and depth-yield pairs before plotting.
TRIM_QUANTILE = 0.95
DEPTH_HISTOGRAM_BINS = 50
YIELD_HISTOGRAM_BINS = 50
COMPLETENESS_HISTOGRAM_BINS = 20
TREND_POINTS = 100
MIN_TREND_PAIRS = 3
MIN_CORRELATION_PAIRS = 11
TOP_COUNTIES = 10
COUNTY_PANEL_TOP = 15
TOP_COMPLETE_ROWS = 5
APPROX_ACCURACY = 10000

# Fields whose availability is reported, as (label, analysis column), in report order.
AVAILABILITY_FIELDS = (
    ("well_id", "well_id"),
    ("county", "county"),
    ("source_type", "source_type"),
    ("depth_m", "depth_m"),
    ("yield_m3_day", "yield_m3_day"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
)


def analysis_frame(mart: DataFrame) -> DataFrame:
    """Mart rows with ``depth_m``, ``yield_m3_day`` and ``completeness_score`` as doubles.

    Stored zeros stay values.  Columns absent from the input are simply not produced.
    """
    cols = list(mart.columns)
    out = [F.col(c) for c in cols if c not in ("yield_m3_day",)]
    if "hole_depth_m" in cols:
        out.append(F.col("hole_depth_m").cast("double").alias("depth_m"))
    if "yield_m3_day" in cols:
        out.append(F.col("yield_m3_day").cast("double").alias("yield_m3_day"))
    if "data_completeness_score" in cols:
        out.append(F.col("data_completeness_score").cast("double").alias("completeness_score"))
    return mart.select(*out)


def _mean_or_null(df: DataFrame, col: str):
    return F.avg(col) if col in df.columns else F.lit(None).cast("double")


def summary_statistics(mart: DataFrame) -> DataFrame:
    a = analysis_frame(mart)

    def distinct(col: str):
        return F.count_distinct(col) if col in a.columns else F.lit(0)

    return a.agg(
        F.count(F.lit(1)).alias("total_records"),
        distinct("county").cast("bigint").alias("unique_counties"),
        distinct("source_type").cast("bigint").alias("unique_source_types"),
        _mean_or_null(a, "depth_m").alias("avg_depth_m"),
        _mean_or_null(a, "yield_m3_day").alias("avg_yield_m3_day"),
        _mean_or_null(a, "completeness_score").alias("avg_completeness"),
    )


def ranked_shares(mart: DataFrame, key: str, count_name: str = "wells") -> DataFrame:
    shares = stats.shares(mart, key, count_name)
    return stats.rank_rows(shares, [F.col(count_name).desc(), F.col(key).asc()])


def source_type_share(mart: DataFrame) -> DataFrame:
    return ranked_shares(mart, "source_type").select("source_type", "wells", "pct", "rank")


def county_share(mart: DataFrame) -> DataFrame:
    return ranked_shares(mart, "county").select("county", "wells", "pct", "rank")


def yield_category_share(mart: DataFrame) -> DataFrame:
    return ranked_shares(mart, "yield_category").select("yield_category", "wells", "pct", "rank")


def depth_histogram(mart: DataFrame) -> DataFrame:
    return stats.equal_width_histogram(analysis_frame(mart), "depth_m", DEPTH_HISTOGRAM_BINS, "wells")


def completeness_histogram(mart: DataFrame) -> DataFrame:
    return stats.equal_width_histogram(
        analysis_frame(mart), "completeness_score", COMPLETENESS_HISTOGRAM_BINS, "wells"
    )


def trimmed_yields(mart: DataFrame) -> DataFrame:
    ys = analysis_frame(mart).select("yield_m3_day").where(F.col("yield_m3_day").isNotNull())
    return stats.trim_at_quantile(ys, ["yield_m3_day"], TRIM_QUANTILE)


def yield_histogram_trimmed(mart: DataFrame) -> DataFrame:
    return stats.equal_width_histogram(trimmed_yields(mart), "yield_m3_day", YIELD_HISTOGRAM_BINS, "wells")


def center_stats(mart: DataFrame) -> DataFrame:
    a = analysis_frame(mart)
    return a.agg(
        F.avg("depth_m").alias("mean_depth_m"),
        F.median("depth_m").cast("double").alias("median_depth_m"),
        F.avg("yield_m3_day").alias("mean_yield_m3_day"),
        F.avg("completeness_score").alias("mean_completeness"),
    )


def depth_boxplot(mart: DataFrame) -> DataFrame:
    return stats.box_plot(analysis_frame(mart), "source_type", "depth_m")


def with_depth_class(a: DataFrame) -> DataFrame:
    return a.withColumn(
        "depth_category", bins.right_closed_class(F.col("depth_m"), bins.DEPTH_CLASS_EDGES, bins.DEPTH_CLASS_LABELS)
    )


def depth_bin_counts(mart: DataFrame) -> DataFrame:
    spark = mart.sparkSession
    counts = (
        with_depth_class(analysis_frame(mart))
        .where(F.col("depth_category").isNotNull())
        .groupBy("depth_category")
        .agg(F.count(F.lit(1)).alias("wells"))
    )
    classes = bins.class_table(spark, bins.DEPTH_CLASS_LABELS, "depth_category")
    return classes.join(counts, "depth_category", "left").select(
        "depth_category", "bin_order", F.coalesce(F.col("wells"), F.lit(0)).cast("bigint").alias("wells")
    )


def yield_class_counts(mart: DataFrame) -> DataFrame:
    """Wells per yield class, empty classes included; wells without a positive yield have none."""
    label = bins.right_closed_class(F.col("yield_m3_day"), bins.YIELD_CLASS_EDGES, bins.YIELD_CLASS_LABELS)
    counts = mart.groupBy(label.alias("yield_class")).agg(F.count(F.lit(1)).alias("wells"))
    classes = bins.class_table(mart.sparkSession, bins.YIELD_CLASS_LABELS, "yield_class")
    return classes.join(counts, "yield_class", "left").select(
        "yield_class", "bin_order", F.coalesce(F.col("wells"), F.lit(0)).cast("bigint").alias("wells")
    )


def mean_yield_by_source_type(mart: DataFrame) -> DataFrame:
    means = (
        analysis_frame(mart)
        .where(F.col("source_type").isNotNull())
        .groupBy("source_type")
        .agg(F.avg("yield_m3_day").alias("mean_yield"))
    )
    return stats.rank_rows(means, [F.col("mean_yield").asc_nulls_last(), F.col("source_type").asc()])


def depth_bin_yield_pivot(mart: DataFrame) -> DataFrame:
    """Mean yield per (depth class, source type) cell, long form; empty cells are absent."""
    cells = (
        with_depth_class(analysis_frame(mart))
        .where(F.col("depth_category").isNotNull() & F.col("source_type").isNotNull())
        .groupBy("depth_category", "source_type")
        .agg(F.avg("yield_m3_day").alias("mean_yield"))
    )
    return cells.where(F.col("mean_yield").isNotNull())


def depth_yield_pairs(mart: DataFrame) -> DataFrame:
    a = analysis_frame(mart)
    return a.select("well_id", "depth_m", "yield_m3_day").where(
        F.col("depth_m").isNotNull() & F.col("yield_m3_day").isNotNull()
    )


def joint_trim_pairs(mart: DataFrame) -> DataFrame:
    return stats.trim_at_quantile(depth_yield_pairs(mart), ["depth_m", "yield_m3_day"], TRIM_QUANTILE)


def trimmed_correlation(mart: DataFrame) -> DataFrame:
    kept = joint_trim_pairs(mart)
    return kept.agg(
        F.count(F.lit(1)).alias("n"), stats.pearson(F.col("depth_m"), F.col("yield_m3_day")).alias("r")
    )


def depth_yield_trend(mart: DataFrame) -> DataFrame:
    kept = joint_trim_pairs(mart)
    fit = kept.agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("yield_m3_day", "depth_m").alias("slope"),
        F.regr_intercept("yield_m3_day", "depth_m").alias("intercept"),
        F.min("depth_m").alias("_lo"),
        F.max("depth_m").alias("_hi"),
    ).where((F.col("_n") >= MIN_TREND_PAIRS) & (F.col("_hi") > F.col("_lo")) & F.col("slope").isNotNull())
    points = fit.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREND_POINTS - 1))).alias("point"), "slope", "intercept", "_lo", "_hi"
    ).withColumn(
        "depth_m", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(TREND_POINTS - 1))
    )
    return points.select(
        F.col("point").cast("int").alias("point"),
        "depth_m",
        (F.col("intercept") + F.col("slope") * F.col("depth_m")).alias("fitted_yield"),
        "slope",
        "intercept",
    )


def correlation_insight(mart: DataFrame) -> DataFrame:
    pairs = depth_yield_pairs(mart)
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), stats.pearson(F.col("depth_m"), F.col("yield_m3_day")).alias("_r"))
    r = F.when(F.col("n") >= MIN_CORRELATION_PAIRS, F.col("_r"))
    return agg.select(
        "n",
        r.alias("r"),
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r > 0, F.lit("positive"))
        .otherwise(F.lit("negative"))
        .alias("label"),
    )


def field_availability(mart: DataFrame) -> DataFrame:
    avail = stats.field_availability(analysis_frame(mart), AVAILABILITY_FIELDS)
    return avail.select("field", F.col("field_order").cast("int"), "pct", bins.grade(F.col("pct")).alias("grade"))


def dominant_source_type(mart: DataFrame) -> DataFrame:
    counts = stats.group_counts(mart, "source_type", "wells")
    return counts.orderBy(F.col("wells").desc(), F.col("source_type").asc()).limit(1)


def insights(mart: DataFrame) -> DataFrame:
    """Up to six sentences, numbered by the ones emitted."""
    summary = summary_statistics(mart)
    dominant = dominant_source_type(mart).select(
        F.col("source_type").alias("_type"), F.col("wells").alias("_type_wells")
    )
    corr = correlation_insight(mart).select(F.col("r").alias("_r"), F.col("label").alias("_label"))
    row = summary.crossJoin(corr).join(dominant, how="left")

    def nonzero(c: str):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    candidates = [
        F.concat(F.lit("Dataset contains "), fmt.thousands(F.col("total_records")), F.lit(" groundwater source records")),
        F.when(
            nonzero("unique_counties"),
            F.concat(F.lit("Data covers "), F.col("unique_counties").cast("string"), F.lit(" Irish counties")),
        ),
        F.when(
            F.col("_type").isNotNull(),
            F.concat(
                F.lit("Most common source type: "), F.col("_type"), F.lit(" ("),
                fmt.thousands(F.col("_type_wells")), F.lit(" records)"),
            ),
        ),
        F.when(
            nonzero("avg_depth_m"),
            F.concat(F.lit("Average well depth: "), fmt.fixed(F.col("avg_depth_m"), 1), F.lit(" meters")),
        ),
        F.when(
            nonzero("avg_yield_m3_day"),
            F.concat(F.lit("Average yield: "), fmt.fixed(F.col("avg_yield_m3_day"), 1), F.lit(" m³/day")),
        ),
        F.when(
            F.col("_label").isNotNull(),
            F.concat(
                F.lit("Depth-Yield correlation: "), fmt.fixed(F.col("_r"), 3), F.lit(" ("), F.col("_label"), F.lit(")")
            ),
        ),
    ]
    sentences = row.select(F.array_compact(F.array(*candidates)).alias("_s"))
    return sentences.select(F.posexplode("_s").alias("_pos", "sentence")).select(
        (F.col("_pos") + 1).cast("int").alias("seq"), "sentence"
    )


def top_counties_by_mean(mart: DataFrame, measure: str, name: str, n: int = TOP_COUNTIES) -> DataFrame:
    means = (
        analysis_frame(mart)
        .where(F.col("county").isNotNull())
        .groupBy("county")
        .agg(F.avg(measure).alias(name))
    )
    return stats.top_k(means, [F.col(name).desc_nulls_last(), F.col("county").asc()], n)


def measure_quantiles_approx(mart: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles and 95th percentile of depth and yield in one pass."""
    a = analysis_frame(mart)
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.95)])
    measures = (("hole_depth_m", "depth_m"), ("yield_m3_day", "yield_m3_day"))
    agg = a.agg(
        *[F.count(col).alias(f"_n{i}") for i, (_, col) in enumerate(measures)],
        *[F.percentile_approx(col, probs, accuracy).alias(f"_q{i}") for i, (_, col) in enumerate(measures)],
    )
    entries = [
        F.struct(
            F.lit(label).alias("measure"),
            F.col(f"_n{i}").cast("bigint").alias("n"),
            *[F.col(f"_q{i}")[j].alias(name) for j, name in enumerate(("p25", "p50", "p75", "p95"))],
        )
        for i, (label, _) in enumerate(measures)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def top_complete_rows(mart: DataFrame, n: int = TOP_COMPLETE_ROWS) -> DataFrame:
    rows = mart.where(F.col("county").isNotNull()).select(
        "well_id", "county", "source_type", "hole_depth_m", "data_completeness_score"
    )
    ranked = stats.top_k(
        rows, [F.col("data_completeness_score").desc_nulls_last(), F.col("well_id").asc()], n
    )
    return ranked.select("rank", "well_id", "county", "source_type", "hole_depth_m", "data_completeness_score")


def top_counties(mart: DataFrame, n: int = TOP_COUNTIES) -> DataFrame:
    counts = stats.group_counts(mart, "county", "wells")
    return stats.top_k(counts, [F.col("wells").desc(), F.col("county").asc()], n)


def source_type_counts(mart: DataFrame) -> DataFrame:
    counts = stats.group_counts(mart, "source_type", "wells")
    return stats.rank_rows(counts, [F.col("wells").desc(), F.col("source_type").asc()])


def yield_category_counts(mart: DataFrame) -> DataFrame:
    counts = stats.group_counts(mart, "yield_category", "wells", keep_null_key=True)
    return stats.rank_rows(counts, [F.col("wells").desc(), F.col("yield_category").asc_nulls_last()])


def drill_decade_counts(mart: DataFrame) -> DataFrame:
    """Wells per drill decade (1900 for 1900-1909), for the drilling-history panel."""
    decade = (F.floor(F.col("drill_year") / 10) * 10).cast("int")
    return (
        mart.where(F.col("drill_year").isNotNull())
        .groupBy(decade.alias("decade"))
        .agg(F.count(F.lit(1)).alias("wells"))
    )


def quality_summary(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.count(F.lit(1)).alias("total"),
        F.round(F.avg(F.col("data_completeness_score").cast("double")), 2).alias("avg_completeness"),
        F.count_if(F.coalesce(F.col("has_yield_data"), F.lit(False))).alias("with_yield"),
        F.count_if(F.coalesce(F.col("has_depth_data"), F.lit(False))).alias("with_depth"),
        F.count_if(F.coalesce(F.col("has_location_data"), F.lit(False))).alias("with_location"),
    )


# Report panels written by the report job, by panel name.
PANELS = {
    "summary": summary_statistics,
    "county_top": lambda m: top_counties(m, COUNTY_PANEL_TOP),
    "county_share": county_share,
    "source_type_share": source_type_share,
    "depth_histogram": depth_histogram,
    "depth_center": center_stats,
    "depth_boxplot": depth_boxplot,
    "depth_classes": depth_bin_counts,
    "depth_top_counties": lambda m: top_counties_by_mean(m, "depth_m", "mean_depth"),
    "yield_histogram": yield_histogram_trimmed,
    "yield_classes": yield_class_counts,
    "yield_share": yield_category_share,
    "yield_by_source_type": mean_yield_by_source_type,
    "yield_top_counties": lambda m: top_counties_by_mean(m, "yield_m3_day", "mean_yield"),
    "correlation_pairs": joint_trim_pairs,
    "correlation": trimmed_correlation,
    "correlation_trend": depth_yield_trend,
    "correlation_heatmap": depth_bin_yield_pivot,
    "quality_histogram": completeness_histogram,
    "quality_fields": field_availability,
    "drill_decades": drill_decade_counts,
    "insights": insights,
}


# Panels are independent jobs; this many are submitted at a time so they share the cluster.
CONCURRENT_PANELS = 4


def write_reports(mart: DataFrame, folder: str, concurrency: int = CONCURRENT_PANELS) -> DataFrame:
    """Write every panel as its own Parquet table under ``folder``; return the panel index.

    The panels read the same mart and nothing else, so their jobs are submitted from a few
    threads and run side by side; any failed panel fails the call.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = mart.sparkSession

    def write(item):
        name, build = item
        path = f"{folder}/{name}"
        build(mart).write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        rows = list(pool.map(write, PANELS.items()))
    return spark.createDataFrame(rows, "panel string, path string")


# ---- (spark, root) entry points ------------------------------------------------------


def mart_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "well_mart")


def wells_summary_statistics(spark, root):
    return summary_statistics(mart_of(spark, root))


def wells_source_type_share(spark, root):
    return source_type_share(mart_of(spark, root))


def wells_county_share(spark, root):
    """Percent of mart wells per county as stored, ranked; the county pie panel."""
    return county_share(mart_of(spark, root))


def wells_yield_category_share(spark, root):
    return yield_category_share(mart_of(spark, root))


def wells_depth_histogram(spark, root):
    return depth_histogram(mart_of(spark, root))


def wells_yield_histogram_trimmed(spark, root):
    return yield_histogram_trimmed(mart_of(spark, root))


def wells_completeness_histogram(spark, root):
    return completeness_histogram(mart_of(spark, root))


def wells_center_stats(spark, root):
    return center_stats(mart_of(spark, root))


def wells_depth_boxplot(spark, root):
    return depth_boxplot(mart_of(spark, root))


def wells_depth_bin_counts(spark, root):
    return depth_bin_counts(mart_of(spark, root))


def wells_yield_class_counts(spark, root):
    return yield_class_counts(mart_of(spark, root))


def wells_mean_yield_by_source_type(spark, root):
    return mean_yield_by_source_type(mart_of(spark, root))


def wells_depth_bin_yield_pivot(spark, root):
    return depth_bin_yield_pivot(mart_of(spark, root))


def wells_joint_trim_pairs(spark, root):
    return joint_trim_pairs(mart_of(spark, root))


def wells_trimmed_correlation(spark, root):
    return trimmed_correlation(mart_of(spark, root))


def wells_depth_yield_trend(spark, root):
    return depth_yield_trend(mart_of(spark, root))


def wells_correlation_insight(spark, root):
    return correlation_insight(mart_of(spark, root))


def wells_field_availability(spark, root):
    return field_availability(mart_of(spark, root))


def wells_dominant_source_type(spark, root):
    return dominant_source_type(mart_of(spark, root))


def wells_insights(spark, root):
    return insights(mart_of(spark, root))


def wells_top_counties_by_mean_depth(spark, root):
    return top_counties_by_mean(mart_of(spark, root), "depth_m", "mean_depth")


def wells_top_counties_by_mean_yield(spark, root):
    return top_counties_by_mean(mart_of(spark, root), "yield_m3_day", "mean_yield")


def wells_measure_quantiles_approx(spark, root):
    return measure_quantiles_approx(mart_of(spark, root))


def wells_top_complete_rows(spark, root):
    return top_complete_rows(mart_of(spark, root))


def wells_top_counties(spark, root):
    return top_counties(mart_of(spark, root))


def wells_source_type_counts(spark, root):
    return source_type_counts(mart_of(spark, root))


def wells_yield_category_counts(spark, root):
    return yield_category_counts(mart_of(spark, root))


def wells_drill_decade_counts(spark, root):
    return drill_decade_counts(mart_of(spark, root))


def wells_quality_summary(spark, root):
    return quality_summary(mart_of(spark, root))


def wells_report_refresh(spark, root):
    """Write all report panels of the given mart into a new run folder; return the index."""
    return write_reports(mart_of(spark, root), new_run_folder(spark, "wells-reports"))
