"""Reference SQL (DuckDB dialect) for the development-indicator queries, used in tests."""

from __future__ import annotations

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _unless_blank(c: str) -> str:
    return f"CASE WHEN {_strip(c)} <> '' THEN {c} END AS {c}"


_YEAR = f"(CASE WHEN regexp_full_match({_strip('date')}, '[0-9]{{4}}') THEN CAST({_strip('date')} AS INTEGER) END)"

MART = f"""mart AS (
  SELECT country_id, indicator_id, {_YEAR} AS year, country_name, {_unless_blank('iso3')},
    indicator_name, value, {_unless_blank('unit')}, {_unless_blank('obs_status')},
    decimal, last_updated, obs_id
  FROM indicator_obs WHERE {_YEAR} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id, indicator_id, {_YEAR} ORDER BY last_updated DESC, obs_id DESC) = 1
),
members AS (SELECT * FROM countries WHERE NOT is_aggregate)"""

MART_SQL = f"WITH {MART}\nSELECT * FROM mart"

VALIDATION_REJECTS_SQL = f"SELECT obs_id, date, 'bad_year' AS reason FROM indicator_obs WHERE {_YEAR} IS NULL"

QUALITY_RATE_SQL = f"""SELECT count(*) AS total, count(*) FILTER (WHERE {_YEAR} IS NOT NULL) AS valid,
  count(*) FILTER (WHERE {_YEAR} IS NOT NULL AND value IS NOT NULL) AS with_value,
  100.0 * count(*) FILTER (WHERE {_YEAR} IS NOT NULL) / nullif(count(*), 0) AS quality_pct
FROM indicator_obs"""

GDP_POPULATION_CORRELATION_SQL = f"""WITH {MART},
g AS (SELECT country_id, year, value FROM mart WHERE indicator_id = 'EC.GDP.CUR' AND value IS NOT NULL),
p AS (SELECT country_id, year, value FROM mart WHERE indicator_id = 'DM.POP.TOT' AND value IS NOT NULL),
pairs AS (
  SELECT g.country_id, g.value AS x, p.value AS y FROM g JOIN p USING (country_id, year)
  WHERE year BETWEEN 2015 AND 2023 AND country_id IN (SELECT country_id FROM members)
)
SELECT count(*) AS n_pairs, count(DISTINCT country_id) AS n_countries,
  CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS r
FROM pairs"""

COUNTRY_YEAR_PIVOT_SQL = f"""WITH {MART}
SELECT country_id, year,
""" + ",\n".join(
    f"  max(value) FILTER (WHERE indicator_id = '{i}') AS {i.lower().replace('.', '_')}"
    for i in (
        "EC.GDP.CUR", "DM.POP.TOT", "DM.POP.GRW", "EC.GDP.PCP", "EN.ELC.ACC", "EN.REN.SHR",
        "HL.LIF.EXP", "ED.PRI.ENR", "EC.INF.CPI", "EN.CO2.PCP", "LB.UNE.TOT", "WT.FRS.WDR",
    )
) + "\nFROM mart GROUP BY country_id, year"

YOY_GROWTH_SQL = f"""WITH {MART}
SELECT a.country_id, a.indicator_id, a.year, a.value, b.value AS prev_value,
  CASE WHEN b.value = 0 THEN NULL ELSE 100.0 * (a.value - b.value) / b.value END AS growth_pct
FROM mart a JOIN mart b ON a.country_id = b.country_id AND a.indicator_id = b.indicator_id AND b.year = a.year - 1
WHERE a.value IS NOT NULL AND b.value IS NOT NULL"""

COVERAGE_SQL = f"""WITH {MART}
SELECT indicator_id, year,
  count(*) FILTER (WHERE value IS NOT NULL AND country_id IN (SELECT country_id FROM members)) AS reporting,
  100.0 * count(*) FILTER (WHERE value IS NOT NULL AND country_id IN (SELECT country_id FROM members))
    / (SELECT count(*) FROM members) AS pct
FROM mart GROUP BY indicator_id, year"""

TOP_COUNTRIES_SQL = f"""WITH {MART}
SELECT CAST(row_number() OVER (ORDER BY value DESC, country_id) AS INTEGER) AS rank, country_id, name, value
FROM mart JOIN members USING (country_id)
WHERE indicator_id = 'EC.GDP.CUR' AND year = 2023 AND value IS NOT NULL
ORDER BY rank LIMIT 10"""

TREND_SLOPE_SQL = f"""WITH {MART}
SELECT country_id, indicator_id, count(DISTINCT year) AS n_years,
  regr_slope(value, CAST(year AS DOUBLE)) AS slope, regr_intercept(value, CAST(year AS DOUBLE)) AS intercept
FROM mart WHERE value IS NOT NULL GROUP BY country_id, indicator_id HAVING count(DISTINCT year) >= 3"""

REGION_MEANS_SQL = f"""WITH {MART}
SELECT region, indicator_id, year, count(value) AS countries, avg(value) AS mean_value
FROM mart JOIN members USING (country_id) GROUP BY ALL HAVING count(value) >= 1"""

INCOME_GROUP_MEANS_SQL = f"""WITH {MART}
SELECT income_level, indicator_id, year, count(value) AS countries, avg(value) AS mean_value
FROM mart JOIN members USING (country_id) GROUP BY ALL HAVING count(value) >= 1"""

REVISIONS_SQL = f"""WITH r AS (
  SELECT country_id, indicator_id, {_YEAR} AS year, last_updated, value FROM indicator_obs WHERE {_YEAR} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id, indicator_id, {_YEAR}, last_updated ORDER BY obs_id DESC) = 1
),
s AS (
  SELECT *, lag(value) OVER (PARTITION BY country_id, indicator_id, year ORDER BY last_updated) AS before
  FROM r WHERE value IS NOT NULL
)
SELECT country_id, indicator_id, year, count(*) AS releases, arg_min(value, last_updated) AS first_value,
  arg_max(value, last_updated) AS latest_value, count(*) FILTER (WHERE value <> before) AS changes,
  100.0 * (arg_max(value, last_updated) - arg_min(value, last_updated)) / nullif(arg_min(value, last_updated), 0) AS revision_pct
FROM s GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

COMPLETE_SERIES_SQL = f"""WITH {MART},
r AS (SELECT country_id, indicator_id, year, value FROM mart WHERE value IS NOT NULL),
spans AS (SELECT country_id, indicator_id, min(year) AS a, max(year) AS b FROM r GROUP BY ALL),
years AS (SELECT country_id, indicator_id, CAST(unnest(range(a, b + 1)) AS INTEGER) AS year FROM spans)
SELECT y.country_id, y.indicator_id, y.year,
  CASE WHEN p.year = y.year THEN p.value ELSE (p.value * (n.year - y.year) + n.value * (y.year - p.year)) / (n.year - p.year) END AS value,
  p.year < y.year AS is_estimated
FROM years y
ASOF JOIN r p ON p.country_id = y.country_id AND p.indicator_id = y.indicator_id AND p.year <= y.year
ASOF JOIN r n ON n.country_id = y.country_id AND n.indicator_id = y.indicator_id AND n.year >= y.year"""
