"""Reference SQL (DuckDB dialect) for the wells mart report queries, used in tests."""

from __future__ import annotations

_PREP = """prep AS (
  SELECT *, CAST(hole_depth_m AS DOUBLE) AS depth_m, CAST(yield_m3_day AS DOUBLE) AS yield_d,
         CAST(data_completeness_score AS DOUBLE) AS completeness_score
  FROM well_mart
)"""


def _histogram(values_sql: str, n: int, count_name: str = "wells") -> str:
    """Equal-width bins from min to max (last bin closed), written from the definition."""
    return f"""WITH v AS ({values_sql}),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {n}) AS bin_lo,
         CASE WHEN i = {n - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {n}) END AS bin_hi
  FROM b, range({n}) t(i)
)
SELECT bin, bin_lo, bin_hi, count(v.x) AS {count_name}
FROM bins LEFT JOIN v ON v.x >= bin_lo AND (v.x < bin_hi OR (bin = {n - 1} AND v.x <= bin_hi))
GROUP BY ALL"""


def _share(key: str) -> str:
    return f"""SELECT {key}, count(*) AS wells, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
  CAST(row_number() OVER (ORDER BY count(*) DESC, {key}) AS INTEGER) AS rank
FROM well_mart WHERE {key} IS NOT NULL GROUP BY {key}"""


def _r(x: str, y: str) -> str:
    """Pearson r, NULL for under two pairs or a constant measure."""
    return f"(CASE WHEN count(*) < 2 OR stddev_samp({x}) = 0 OR stddev_samp({y}) = 0 THEN NULL ELSE corr({x}, {y}) END)"


_DEPTH_CLASS = """CASE WHEN depth_m IS NULL OR depth_m <= 0 THEN NULL WHEN depth_m <= 30 THEN 'Shallow (<30m)'
  WHEN depth_m <= 60 THEN 'Medium (30-60m)' WHEN depth_m <= 100 THEN 'Deep (60-100m)'
  WHEN depth_m <= 200 THEN 'Very Deep (100-200m)' ELSE 'Ultra Deep (>200m)' END"""

_TRIMMED = f"""{_PREP},
pairs AS (SELECT well_id, depth_m, yield_d FROM prep WHERE depth_m IS NOT NULL AND yield_d IS NOT NULL),
cut AS (SELECT quantile_cont(depth_m, 0.95) AS qd, quantile_cont(yield_d, 0.95) AS qy FROM pairs),
kept AS (SELECT well_id, depth_m, yield_d FROM pairs, cut WHERE depth_m <= qd AND yield_d <= qy)"""

SUMMARY_STATISTICS_SQL = f"""WITH {_PREP}
SELECT count(*) AS total_records, count(DISTINCT county) AS unique_counties,
  count(DISTINCT source_type) AS unique_source_types, avg(depth_m) AS avg_depth_m,
  avg(yield_d) AS avg_yield_m3_day, avg(completeness_score) AS avg_completeness
FROM prep"""

SOURCE_TYPE_SHARE_SQL = _share("source_type")
YIELD_CATEGORY_SHARE_SQL = _share("yield_category")
COUNTY_SHARE_SQL = _share("county")

DEPTH_HISTOGRAM_SQL = _histogram("SELECT CAST(hole_depth_m AS DOUBLE) AS x FROM well_mart WHERE hole_depth_m IS NOT NULL", 50)
COMPLETENESS_HISTOGRAM_SQL = _histogram(
    "SELECT CAST(data_completeness_score AS DOUBLE) AS x FROM well_mart WHERE data_completeness_score IS NOT NULL", 20
)
YIELD_HISTOGRAM_TRIMMED_SQL = _histogram(
    "SELECT y AS x FROM (SELECT CAST(yield_m3_day AS DOUBLE) AS y FROM well_mart WHERE yield_m3_day IS NOT NULL) "
    "WHERE y <= (SELECT quantile_cont(CAST(yield_m3_day AS DOUBLE), 0.95) FROM well_mart)",
    50,
)

CENTER_STATS_SQL = f"""WITH {_PREP}
SELECT avg(depth_m) AS mean_depth_m, quantile_cont(depth_m, 0.5) AS median_depth_m,
  avg(yield_d) AS mean_yield_m3_day, avg(completeness_score) AS mean_completeness
FROM prep"""

DEPTH_BOXPLOT_SQL = f"""WITH {_PREP},
q AS (
  SELECT source_type, count(depth_m) AS n, quantile_cont(depth_m, 0.25) AS q1,
    quantile_cont(depth_m, 0.5) AS median, quantile_cont(depth_m, 0.75) AS q3
  FROM prep WHERE source_type IS NOT NULL GROUP BY source_type
),
w AS (
  SELECT q.source_type,
    min(depth_m) FILTER (WHERE depth_m >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
    max(depth_m) FILTER (WHERE depth_m <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
    count(*) FILTER (WHERE depth_m < q1 - 1.5 * (q3 - q1) OR depth_m > q3 + 1.5 * (q3 - q1)) AS outliers
  FROM prep JOIN q USING (source_type) WHERE depth_m IS NOT NULL GROUP BY q.source_type
)
SELECT source_type, n, q1, median, q3, whisker_lo, whisker_hi, CASE WHEN n > 0 THEN coalesce(outliers, 0) END AS outliers
FROM q LEFT JOIN w USING (source_type)"""

DEPTH_BIN_COUNTS_SQL = f"""WITH {_PREP},
classes(depth_category, bin_order) AS (VALUES ('Shallow (<30m)', 1), ('Medium (30-60m)', 2),
  ('Deep (60-100m)', 3), ('Very Deep (100-200m)', 4), ('Ultra Deep (>200m)', 5)),
c AS (SELECT {_DEPTH_CLASS} AS depth_category, count(*) AS wells FROM prep GROUP BY 1)
SELECT depth_category, bin_order, coalesce(wells, 0) AS wells FROM classes LEFT JOIN c USING (depth_category)"""

YIELD_CLASS_COUNTS_SQL = """WITH classes(yield_class, bin_order, lo, hi) AS (VALUES
  ('Very Low (<10)', 1, 0, 10), ('Low (10-50)', 2, 10, 50), ('Medium (50-100)', 3, 50, 100),
  ('High (100-500)', 4, 100, 500), ('Very High (>500)', 5, 500, 1e9))
SELECT yield_class, bin_order, count(yield_m3_day) AS wells
FROM classes LEFT JOIN well_mart ON yield_m3_day > lo AND yield_m3_day <= hi GROUP BY ALL"""

MEAN_YIELD_BY_SOURCE_TYPE_SQL = f"""WITH {_PREP}
SELECT source_type, avg(yield_d) AS mean_yield,
  CAST(row_number() OVER (ORDER BY avg(yield_d) ASC NULLS LAST, source_type) AS INTEGER) AS rank
FROM prep WHERE source_type IS NOT NULL GROUP BY source_type"""

DEPTH_BIN_YIELD_PIVOT_SQL = f"""WITH {_PREP}
SELECT {_DEPTH_CLASS} AS depth_category, source_type, avg(yield_d) AS mean_yield
FROM prep WHERE source_type IS NOT NULL AND ({_DEPTH_CLASS}) IS NOT NULL
GROUP BY ALL HAVING avg(yield_d) IS NOT NULL"""

JOINT_TRIM_PAIRS_SQL = f"""WITH {_TRIMMED}
SELECT well_id, depth_m, yield_d AS yield_m3_day FROM kept"""

TRIMMED_CORRELATION_SQL = f"""WITH {_TRIMMED}
SELECT count(*) AS n, {_r('depth_m', 'yield_d')} AS r FROM kept"""

DEPTH_YIELD_TREND_SQL = f"""WITH {_TRIMMED},
fit AS (
  SELECT regr_slope(yield_d, depth_m) AS slope, regr_intercept(yield_d, depth_m) AS intercept,
    min(depth_m) AS lo, max(depth_m) AS hi, count(*) AS n FROM kept
)
SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99.0 AS depth_m,
  intercept + slope * (lo + i * (hi - lo) / 99.0) AS fitted_yield, slope, intercept
FROM fit, range(100) t(i) WHERE n >= 3 AND hi > lo"""

CORRELATION_INSIGHT_SQL = f"""WITH {_PREP},
c AS (SELECT count(*) AS n, {_r('depth_m', 'yield_d')} AS r0 FROM prep WHERE depth_m IS NOT NULL AND yield_d IS NOT NULL)
SELECT n, CASE WHEN n > 10 THEN r0 END AS r,
  CASE WHEN n <= 10 OR r0 IS NULL THEN NULL WHEN r0 > 0 THEN 'positive' ELSE 'negative' END AS label
FROM c"""

FIELD_AVAILABILITY_SQL = f"""WITH {_PREP},
p AS (
  SELECT 'well_id' AS field, 1 AS field_order, 100.0 * count(well_id) / count(*) AS pct FROM prep
  UNION ALL SELECT 'county', 2, 100.0 * count(county) / count(*) FROM prep
  UNION ALL SELECT 'source_type', 3, 100.0 * count(source_type) / count(*) FROM prep
  UNION ALL SELECT 'depth_m', 4, 100.0 * count(depth_m) / count(*) FROM prep
  UNION ALL SELECT 'yield_m3_day', 5, 100.0 * count(yield_d) / count(*) FROM prep
)
SELECT field, field_order, pct, CASE WHEN pct > 80 THEN 'green' WHEN pct > 50 THEN 'orange' ELSE 'red' END AS grade FROM p"""

DOMINANT_SOURCE_TYPE_SQL = """SELECT source_type, count(*) AS wells FROM well_mart WHERE source_type IS NOT NULL
GROUP BY source_type ORDER BY wells DESC, source_type LIMIT 1"""

INSIGHTS_SQL = f"""WITH {_PREP},
s AS (SELECT count(*) AS total, count(DISTINCT county) AS counties, avg(depth_m) AS d, avg(yield_d) AS y FROM prep),
t AS ({DOMINANT_SOURCE_TYPE_SQL}),
c AS ({CORRELATION_INSIGHT_SQL.replace("WITH " + _PREP + ",", "WITH")}),
lines AS (
  SELECT 1 AS k, format('Dataset contains {{:,}} groundwater source records', total) AS sentence FROM s
  UNION ALL SELECT 2, format('Data covers {{}} Irish counties', counties) FROM s WHERE counties <> 0
  UNION ALL SELECT 3, format('Most common source type: {{}} ({{:,}} records)', source_type, wells) FROM t
  UNION ALL SELECT 4, format('Average well depth: {{:.1f}} meters', d) FROM s WHERE d IS NOT NULL AND d <> 0
  UNION ALL SELECT 5, format('Average yield: {{:.1f}} m³/day', y) FROM s WHERE y IS NOT NULL AND y <> 0
  UNION ALL SELECT 6, format('Depth-Yield correlation: {{:.3f}} ({{}})', r, label) FROM c WHERE label IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS seq, sentence FROM lines"""

_TOP_MEAN = """WITH {prep}
SELECT county, avg({m}) AS {name}, CAST(row_number() OVER (ORDER BY avg({m}) DESC NULLS LAST, county) AS INTEGER) AS rank
FROM prep WHERE county IS NOT NULL GROUP BY county ORDER BY {name} DESC NULLS LAST, county LIMIT 10"""
TOP_COUNTIES_BY_MEAN_DEPTH_SQL = _TOP_MEAN.format(prep=_PREP, m="depth_m", name="mean_depth")
TOP_COUNTIES_BY_MEAN_YIELD_SQL = _TOP_MEAN.format(prep=_PREP, m="yield_d", name="mean_yield")

TOP_COMPLETE_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY data_completeness_score DESC NULLS LAST, well_id) AS INTEGER) AS rank,
  well_id, county, source_type, hole_depth_m, data_completeness_score
FROM well_mart WHERE county IS NOT NULL ORDER BY rank LIMIT 5"""

TOP_COUNTIES_SQL = """SELECT county, count(*) AS wells, CAST(row_number() OVER (ORDER BY count(*) DESC, county) AS INTEGER) AS rank
FROM well_mart WHERE county IS NOT NULL GROUP BY county ORDER BY wells DESC, county LIMIT 10"""

SOURCE_TYPE_COUNTS_SQL = """SELECT source_type, count(*) AS wells,
  CAST(row_number() OVER (ORDER BY count(*) DESC, source_type) AS INTEGER) AS rank
FROM well_mart WHERE source_type IS NOT NULL GROUP BY source_type"""

YIELD_CATEGORY_COUNTS_SQL = """SELECT yield_category, count(*) AS wells,
  CAST(row_number() OVER (ORDER BY count(*) DESC, yield_category NULLS LAST) AS INTEGER) AS rank
FROM well_mart GROUP BY yield_category"""

QUALITY_SUMMARY_SQL = """SELECT count(*) AS total, round(avg(CAST(data_completeness_score AS DOUBLE)), 2) AS avg_completeness,
  count(*) FILTER (WHERE has_yield_data) AS with_yield, count(*) FILTER (WHERE has_depth_data) AS with_depth,
  count(*) FILTER (WHERE has_location_data) AS with_location
FROM well_mart"""

DRILL_DECADE_COUNTS_SQL = """SELECT CAST(floor(drill_year / 10) * 10 AS INTEGER) AS decade, count(*) AS wells
FROM well_mart WHERE drill_year IS NOT NULL GROUP BY 1"""

NEIGHBOUR_YIELD_SQL = """WITH w AS (
  SELECT well_id, CAST(coord_x * 10000 AS HUGEINT) AS x, CAST(coord_y * 10000 AS HUGEINT) AS y, yield_m3_day AS q FROM well_mart
  WHERE has_location_data AND coord_x IS NOT NULL AND coord_y IS NOT NULL
),
near AS (
  SELECT a.well_id, b.q, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d
  FROM w a JOIN w b ON a.well_id <> b.well_id
)
SELECT w.well_id, count(d) AS neighbours, sqrt(CAST(min(d) AS DOUBLE)) / 10000 AS nearest_m,
  CAST(coalesce(sum(near.q), 0) AS DECIMAL(20,2)) AS neighbour_yield_m3_day
FROM w LEFT JOIN near ON near.well_id = w.well_id AND d <= 400000000000000 GROUP BY w.well_id"""
