"""Binning and grading expressions built from edges and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Mart yield bands, left-closed on 10, 100 and 500 m3/day.
YIELD_BAND_EDGES = (10.0, 100.0, 500.0)
YIELD_BAND_LABELS = (
    "Low (<10 m³/day)",
    "Medium (10-100 m³/day)",
    "High (100-500 m³/day)",
    "Very High (500+ m³/day)",
)
UNKNOWN = "Unknown"

# Analysis depth classes, right-closed on 0, 30, 60, 100, 200 and open above.
DEPTH_CLASS_EDGES = (0.0, 30.0, 60.0, 100.0, 200.0)
DEPTH_CLASS_LABELS = (
    "Shallow (<30m)",
    "Medium (30-60m)",
    "Deep (60-100m)",
    "Very Deep (100-200m)",
    "Ultra Deep (>200m)",
)

# Analysis yield classes, right-closed on 0, 10, 50, 100, 500 and open above.
YIELD_CLASS_EDGES = (0.0, 10.0, 50.0, 100.0, 500.0)
YIELD_CLASS_LABELS = (
    "Very Low (<10)",
    "Low (10-50)",
    "Medium (50-100)",
    "High (100-500)",
    "Very High (>500)",
)

# Availability grades: above 80 percent green, above 50 orange, else red.
GRADE_THRESHOLDS = ((80.0, "green"), (50.0, "orange"))
GRADE_FLOOR = "red"


def left_closed_band(c: Column, edges: Sequence[float], labels: Sequence[str], missing: str | None) -> Column:
    """Label of ``c`` for bands ``(-inf, e0), [e0, e1), ..., [e_last, inf)``; ``missing`` for NULL."""
    expr = F.when(c.isNull(), F.lit(missing))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def right_closed_class(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label for classes ``(e0, e1], (e1, e2], ..., (e_last, inf)``; NULL at or below e0."""
    expr = F.when(c.isNull() | (c <= F.lit(edges[0])), F.lit(None).cast("string"))
    for edge, label in zip(edges[1:], labels):
        expr = expr.when(c <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges) - 1]))


def class_table(spark: SparkSession, labels: Sequence[str], label_col: str) -> DataFrame:
    """The fixed list of class labels with their 1-based order, to keep empty classes."""
    return spark.createDataFrame(
        [(label, i) for i, label in enumerate(labels, start=1)], f"{label_col} string, bin_order int"
    )


def grade(pct: Column) -> Column:
    expr = None
    for threshold, label in GRADE_THRESHOLDS:
        cond = pct > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(GRADE_FLOOR))
