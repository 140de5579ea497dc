"""Statistics operators against NumPy on made-up values, including edge values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.operators import stats


def _frame(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "v double")


@pytest.mark.parametrize(
    "values,bins",
    [([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10], 5), ([0.1 * i for i in range(97)] + [3.3, 3.3], 50), ([7, 7, 7], 4),
     (list(np.random.default_rng(1).gamma(2.0, 30.0, 500)), 50)],
)
def test_histogram_matches_numpy(spark, values, bins):
    got = stats.equal_width_histogram(_frame(spark, values), "v", bins, "n").orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values, dtype=float), bins=bins)
    assert [r["n"] for r in got] == list(counts)
    assert all(math.isclose(r["bin_lo"], edges[i], rel_tol=1e-12, abs_tol=1e-12) for i, r in enumerate(got))
    assert sum(r["n"] for r in got) == len(values)


def test_histogram_of_nothing_is_empty(spark):
    assert stats.equal_width_histogram(_frame(spark, []), "v", 10, "n").count() == 0


def test_box_plot_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(rng.normal(50, 15, 300)) + [400.0, -200.0]
    df = _frame(spark, values).withColumn("g", F.lit("a"))
    r = stats.box_plot(df, "g", "v").first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    arr = np.array(values)
    lo = arr[arr >= q1 - 1.5 * iqr].min()
    hi = arr[arr <= q3 + 1.5 * iqr].max()
    assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
    assert r["whisker_lo"] == lo and r["whisker_hi"] == hi
    assert r["outliers"] == int(((arr < lo) | (arr > hi)).sum())


def test_pearson_and_trend_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 100, 200)
    y = 3 + 0.5 * x + rng.normal(0, 5, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = df.agg(stats.pearson(F.col("x"), F.col("y")).alias("r"), F.regr_slope("y", "x").alias("s"),
               F.regr_intercept("y", "x").alias("i")).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(r["r"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    assert math.isclose(r["s"], slope, rel_tol=1e-9) and math.isclose(r["i"], intercept, rel_tol=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(stats.pearson(F.col("x"), F.col("y"))).first()[0] is None


def test_exact_quantile_is_linear_interpolation(spark):
    values = [1, 2, 3, 4, 10]
    cut = stats.quantile_cutoffs(_frame(spark, values), ["v"], 0.95).first()[0]
    assert math.isclose(cut, np.quantile(values, 0.95))


def test_approximate_quantiles_stay_within_rank_error(spark, small_dir):
    from stratum.plans import ev, wells_reports

    mart = spark.read.parquet(f"{small_dir}/well_mart.parquet")
    for row in wells_reports.measure_quantiles_approx(mart).collect():
        col = "hole_depth_m" if row["measure"] == "hole_depth_m" else "yield_m3_day"
        values = sorted(float(r[0]) for r in mart.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
    m = ev.mart_of(spark, small_dir)
    for row in ev.range_quantiles_approx(m).collect():
        values = sorted(r[0] for r in m.where((F.col("make") == row["make"]) & (F.col("electric_range") > 0)).select("electric_range").collect())
        n = len(values)
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(values) if x == row[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("p", [0.0, 0.25, 0.95, 1.0])
@pytest.mark.parametrize("n", [1, 2, 11, 10_001, 30_000])
def test_exact_quantiles_of_skewed_values(spark, p, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.pareto(1.0, n) * 10, 2)
    values[: n // 3] = 7.5
    rows = spark.createDataFrame(pd.DataFrame({"v": values, "w": -values})).repartition(5)
    got = stats.quantile_cutoffs(rows, ["v", "w"], p).collect()
    assert len(got) == 1
    assert list(got[0]) == pytest.approx([np.quantile(values, p), np.quantile(-values, p)], rel=1e-12)


def test_quantile_of_nothing_is_null(spark):
    assert [tuple(r) for r in stats.quantile_cutoffs(_frame(spark, []), ["v"], 0.5).collect()] == [(None,)]
