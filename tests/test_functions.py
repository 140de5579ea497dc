"""Column functions against plain-Python versions of the same rules, on made-up values."""

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.functions import bins, numbers, text

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_clean(s):
    if s is None:
        return None
    t = " ".join(s.split())
    return None if t == "" or t.lower() in ("none", "null", "n/a", "na") else t


def py_number(s):
    if s is None:
        return None
    t = s.strip()
    if not NUMBER.match(t):
        return None
    return float(t)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


WHITE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aB1.-/n") + list(WHITE)), max_size=12), min_size=1, max_size=40))
def test_clean_text_matches_python(spark, values):
    assert _eval(spark, values, text.clean_text) == [py_clean(v) for v in values]


def test_clean_text_markers(spark):
    values = ["  Co.   Cork ", "NULL", " n/a ", "Na", "none", "", None, "W\t1", " X　"]
    assert _eval(spark, values, text.clean_text) == [py_clean(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789.+-eE xnaifd", max_size=8), st.sampled_from(["nan", "inf", "1d", "0x1p3"])), min_size=1, max_size=40))
def test_parse_number_matches_python(spark, values):
    got = _eval(spark, values, numbers.parse_number)
    want = [py_number(v) for v in values]
    assert all((a is None and b is None) or (a is not None and b is not None and math.isclose(a, b)) for a, b in zip(got, want))


def test_number_forms(spark):
    values = ["007", "-5", "1e3", "12-34", " 2.5 ", ".5", "5.", "nan", "NaN", "inf", "1_000", "0x1p3", "1d", "", None]
    assert _eval(spark, values, numbers.parse_number) == [7.0, -5.0, 1000.0, None, 2.5, 0.5, 5.0] + [None] * 8
    inf = _eval(spark, ["inf", "-Infinity", "1e9"], lambda c: numbers.parse_number(c, allow_infinity=True))
    assert inf == [float("inf"), float("-inf"), 1e9]


def test_epoch_year_in_utc(spark):
    cases = [-1, 0, 1924992000000 - 1, 1924992000000, -5364662400000, -5364662400001]
    df = spark.createDataFrame([(float(c),) for c in cases], "ms double")
    got = [r[0] for r in df.select(numbers.epoch_ms_year(F.col("ms"))).collect()]
    want = [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=c) for c in cases]
    assert got[:3] == [w.year for w in want[:3]] and got[3] is None and got[4] == 1800 and got[5] is None


@pytest.mark.parametrize(
    "value,band,depth_class",
    [(None, "Unknown", None), (-1.0, "Low (<10 m³/day)", None), (0.0, "Low (<10 m³/day)", None),
     (9.999, "Low (<10 m³/day)", "Shallow (<30m)"), (10.0, "Medium (10-100 m³/day)", "Shallow (<30m)"),
     (30.0, "Medium (10-100 m³/day)", "Shallow (<30m)"), (30.01, "Medium (10-100 m³/day)", "Medium (30-60m)"),
     (100.0, "High (100-500 m³/day)", "Deep (60-100m)"), (200.0, "High (100-500 m³/day)", "Very Deep (100-200m)"),
     (500.0, "Very High (500+ m³/day)", "Ultra Deep (>200m)")],
)
def test_bands_and_classes(spark, value, band, depth_class):
    df = spark.createDataFrame([(value,)], "v double")
    r = df.select(
        bins.left_closed_band(F.col("v"), bins.YIELD_BAND_EDGES, bins.YIELD_BAND_LABELS, bins.UNKNOWN),
        bins.right_closed_class(F.col("v"), bins.DEPTH_CLASS_EDGES, bins.DEPTH_CLASS_LABELS),
    ).first()
    assert (r[0], r[1]) == (band, depth_class)


def test_grades(spark):
    df = spark.createDataFrame([(80.0,), (80.1,), (50.0,), (50.1,), (None,)], "p double")
    assert [r[0] for r in df.select(bins.grade(F.col("p"))).collect()] == ["orange", "green", "red", "orange", "red"]


def test_truncate_integer(spark):
    values = ["-3.9", "3.9", "12", "1e3", "junk", None]
    assert _eval(spark, values, numbers.truncate_integer) == [-3, 3, 12, 1000, None, None]
