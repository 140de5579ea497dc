"""Descriptive statistics as distributed aggregates.

Everything here is a lazy DataFrame.  Table-wide statistics are one-row aggregates that are
cross-joined (a provably one-row broadcast) back onto rows when rows must be compared with
them; per-group statistics are joined on the group key and left to the planner, which
broadcasts them only when their measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Box-plot whiskers reach the farthest values within 1.5 IQR of the quartiles.
WHISKER_IQR = 1.5
# An exact quantile is searched among the rows within this share of all rows on either side of
# it; the approximate quantiles that mark them are off by a tenth of that at most.
QUANTILE_MARGIN = 0.001


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1.. in ``order``; use on aggregated or limited (bounded) results only."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank (plans as TakeOrderedAndProject)."""
    return rank_rows(df.orderBy(*order).limit(k), order, name)


def group_counts(df: DataFrame, key: str, count_name: str, keep_null_key: bool = False) -> DataFrame:
    rows = df if keep_null_key else df.where(F.col(key).isNotNull())
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def shares(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Count per non-null key and its percent of all rows with a non-null key."""
    counts = group_counts(df, key, count_name)
    total = counts.agg(F.sum(count_name).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        key, count_name, (F.col(count_name) * F.lit(100.0) / F.col("_total")).alias("pct")
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int, count_name: str) -> DataFrame:
    """Histogram with ``bins`` equal-width bins from min to max, the last bin closed.

    Bin i covers ``[lo + i*w, lo + (i+1)*w)``; a constant column is widened by 0.5 on each
    side.  Empty bins are kept with 0; no rows when there are no values.
    """
    v = values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    raw = v.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).where(F.col("_lo0").isNotNull())
    bounds = raw.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    guess = F.least(
        F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(bins)).cast("int"),
        F.lit(bins - 1),
    )
    # Move the guess so the value lies within the edges as computed, like numpy does.
    down = F.when(F.col("_v") < edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g"))
    up = F.when(
        (F.col("_v") >= edge(F.col("_g2") + 1)) & (F.col("_g2") != F.lit(bins - 1)), F.col("_g2") + 1
    ).otherwise(F.col("_g2"))
    counts = (
        v.crossJoin(F.broadcast(bounds))
        .withColumn("_g", guess)
        .withColumn("_g2", down)
        .select(up.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    grid = bounds.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi", "_w"
    ).select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_lo"),
        F.when(F.col("bin") == F.lit(bins - 1), F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
        .alias("bin_hi"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate; NULL for fewer than two pairs or a constant measure."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _quantile(df: DataFrame, col: str, p: float) -> DataFrame:
    """One row with the exact ``p`` quantile of ``col``; NULL without values.

    Approximate quantiles mark a narrow range around it.  Rows below the range are only
    counted, equal values inside it are counted together, and what lies above is left out.
    """
    v = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    marks = F.array(F.lit(max(0.0, p - QUANTILE_MARGIN)), F.lit(min(1.0, p + QUANTILE_MARGIN)))
    accuracy = int(10 / QUANTILE_MARGIN)
    near = v.agg(
        F.count("_v").alias("_rows"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", marks, accuracy).alias("_marks"),
    )
    # The margin must span some rows, or rounding could put the quantile outside it.
    wide = F.col("_rows") * F.lit(QUANTILE_MARGIN) < 10
    near = near.select(
        (F.lit(p) * (F.col("_rows") - 1)).alias("_at"),
        F.when(wide, F.col("_min")).otherwise(F.col("_marks")[0]).alias("_lo"),
        F.when(wide, F.col("_max")).otherwise(F.col("_marks")[1]).alias("_hi"),
    )
    counts = (
        v.crossJoin(F.broadcast(near))
        .where(F.col("_v") <= F.col("_hi"))
        .groupBy("_at", F.when(F.col("_v") < F.col("_lo"), F.lit(float("-inf"))).otherwise(F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    upto = counts.withColumn("_upto", F.sum("_n").over(Window.partitionBy("_at").orderBy("_v")))
    low, high = F.floor("_at"), F.ceil("_at")
    found = upto.agg(
        F.first("_at").alias("_at"),
        F.min(F.when(F.col("_upto") > low, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_upto") > high, F.col("_v"))).alias("_b"),
    )
    between = (high - F.col("_at")) * F.col("_a") + (F.col("_at") - low) * F.col("_b")
    return found.select(F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(between).alias(f"_q_{col}"))


def quantile_cutoffs(df: DataFrame, cols: Sequence[str], p: float) -> DataFrame:
    """One row with the exact, linearly interpolated ``p`` quantile of each column."""
    cut = _quantile(df, cols[0], p)
    for c in cols[1:]:
        cut = cut.crossJoin(F.broadcast(_quantile(df, c, p)))
    return cut


def trim_at_quantile(df: DataFrame, cols: Sequence[str], p: float) -> DataFrame:
    """Rows whose every column is at or below that column's ``p`` quantile over ``df``."""
    cut = quantile_cutoffs(df, cols, p)
    cond = None
    for c in cols:
        term = F.col(c) <= F.col(f"_q_{c}")
        cond = term if cond is None else cond & term
    return df.crossJoin(F.broadcast(cut)).where(cond).select(*df.columns)


def box_plot(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ``value`` per distinct non-null ``group``.

    Everything is computed from the number of rows per group and value.
    """
    rows = df.where(F.col(group).isNotNull()).groupBy(group, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    quart = rows.groupBy(group).agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0)).alias("n"),
        F.percentile(F.col("_v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n")).alias("_q"),
    ).select(
        group,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_lo_fence", F.col("q1") - F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi_fence", F.col("q3") + F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1"))
    )
    whiskers = (
        rows.where(F.col("_v").isNotNull())
        .join(quart.select(group, "_lo_fence", "_hi_fence"), group)
        .groupBy(group)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo_fence"), F.col("_v"))).alias("whisker_lo"),
            F.max(F.when(F.col("_v") <= F.col("_hi_fence"), F.col("_v"))).alias("whisker_hi"),
            F.sum(
                F.when((F.col("_v") < F.col("_lo_fence")) | (F.col("_v") > F.col("_hi_fence")), F.col("_n"))
            ).alias("outliers"),
        )
    )
    return quart.join(whiskers, group, "left").select(
        group,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_lo",
        "whisker_hi",
        F.when(F.col("n") > 0, F.coalesce(F.col("outliers"), F.lit(0))).cast("bigint").alias("outliers"),
    )


def field_availability(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Percent non-null per (label, column) pair present in ``df``, in the given order."""
    present = [(label, col) for label, col in fields if col in df.columns]
    total = F.count(F.lit(1))
    agg = df.agg(*[F.try_divide(F.count(col) * F.lit(100.0), total).alias(f"_p{i}") for i, (_, col) in enumerate(present)])
    entries = [
        F.struct(F.lit(label).alias("field"), F.lit(i + 1).alias("field_order"), F.col(f"_p{i}").alias("pct"))
        for i, (label, _) in enumerate(present)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
