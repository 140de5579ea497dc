"""The readable summary of the wells mart, one row per line, as it ends a mart load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import bins, fmt
from stratum.plans import wells_reports as reports
from stratum.session import read_table

MISSING = "N/A"
ID_CHARACTERS = 20


def known(c: Column) -> Column:
    """The text, or 'Unknown' where it is null or empty."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(bins.UNKNOWN))


def summary_text(mart: DataFrame) -> DataFrame:
    """``section, position, label, value``: total, counts per county, source type and yield category, quality, samples."""

    def counts(section: str, ranked: DataFrame, key: str) -> DataFrame:
        return ranked.select(F.lit(section).alias("section"), F.col("rank").alias("position"), known(F.col(key)).alias("label"), fmt.thousands(F.col("wells")).alias("value"))

    def lines(section: str, *entries: tuple[str, Column]) -> Column:
        return F.array(*[F.struct(F.lit(section).alias("section"), F.lit(i + 1).alias("position"), F.lit(label).alias("label"), value.alias("value")) for i, (label, value) in enumerate(entries)])

    average = F.concat(fmt.fixed(F.col("avg_completeness"), 2), F.lit("/100"))
    quality = reports.quality_summary(mart).select(F.inline(F.concat(
        lines("total", ("Total records in Mart", fmt.thousands(F.col("total")))),
        lines(
            "quality",
            ("Average Completeness Score", F.coalesce(average, F.lit(MISSING))),
            ("Records with Yield Data", fmt.thousands(F.col("with_yield"))),
            ("Records with Depth Data", fmt.thousands(F.col("with_depth"))),
            ("Records with Location Data", fmt.thousands(F.col("with_location"))),
        ),
    )))
    # Decimals round to the even digit when halfway: 12.25 gives 12.2.
    depth = F.when(F.col("hole_depth_m") != 0, F.concat(F.bround("hole_depth_m", 1).cast("decimal(9,1)").cast("string"), F.lit("m")))
    score = F.concat(F.lit("Score: "), F.coalesce(F.col("data_completeness_score").cast("string"), F.lit(MISSING)))
    samples = reports.top_complete_rows(mart).select(
        F.lit("sample").alias("section"),
        F.col("rank").alias("position"),
        known(F.substring("well_id", 1, ID_CHARACTERS)).alias("label"),
        F.concat_ws(" | ", known(F.col("county")), known(F.col("source_type")), F.coalesce(depth, F.lit(MISSING)), score).alias("value"),
    )
    parts = [
        quality,
        counts("county", reports.top_counties(mart), "county"),
        counts("source_type", reports.source_type_counts(mart), "source_type"),
        counts("yield_category", reports.yield_category_counts(mart), "yield_category"),
        samples,
    ]
    return reduce(DataFrame.unionByName, parts)


def wells_mart_summary_text(spark: SparkSession, root: str) -> DataFrame:
    return summary_text(read_table(spark, root, "well_mart"))
