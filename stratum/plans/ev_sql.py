"""Reference SQL (DuckDB dialect) for the EV registration queries, used in tests."""

from __future__ import annotations

from stratum.plans.ev import CSV_FIELDS, MART_COLUMNS

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _t(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


_TRIMMED = ", ".join(f"{_t(c)} AS {c}" for c in CSV_FIELDS)

PARSED = f"""trimmed AS (SELECT row_id, source_file, line_no, {_TRIMMED} FROM ev_rows),
parsed AS (
  SELECT row_id, source_file, line_no,
    CASE WHEN regexp_full_match(dol_vehicle_id, '[+-]?[0-9]+') THEN TRY_CAST(dol_vehicle_id AS BIGINT) END AS vid,
    CASE WHEN regexp_full_match(modified_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
         THEN try_strptime(modified_at, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS modified,
    CASE WHEN regexp_full_match(model_year, '[0-9]{{4}}') THEN CAST(model_year AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(electric_range, '[0-9]+') THEN TRY_CAST(electric_range AS INTEGER) END AS rng,
    CASE WHEN regexp_full_match(base_msrp, '[0-9]+') THEN TRY_CAST(base_msrp AS INTEGER) END AS msrp,
    CASE WHEN regexp_full_match(legislative_district, '[+-]?[0-9]+') THEN TRY_CAST(legislative_district AS INTEGER) END AS district,
    *
  FROM trimmed
),
checked AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN vid IS NULL THEN 'bad_vehicle_id' END,
    CASE WHEN modified IS NULL THEN 'bad_modified_at' END,
    CASE WHEN year IS NULL THEN 'bad_model_year' END,
    CASE WHEN electric_range IS NOT NULL AND rng IS NULL THEN 'bad_electric_range' END,
    CASE WHEN base_msrp IS NOT NULL AND msrp IS NULL THEN 'bad_base_msrp' END
  ], lambda r: r IS NOT NULL)) AS reasons FROM parsed
),
mart AS (
  SELECT vid AS dol_vehicle_id, vin_1_10, county, city, state, postal_code, year AS model_year, upper(make) AS make,
    model, ev_type, cafv_eligibility, rng AS electric_range, msrp AS base_msrp, district AS legislative_district,
    vehicle_location, electric_utility, census_tract, modified AS modified_at
  FROM checked WHERE len(reasons) = 0
  QUALIFY row_number() OVER (PARTITION BY vid ORDER BY modified DESC, source_file DESC, line_no DESC) = 1
)"""

MART_SQL = f"WITH {PARSED}\nSELECT {', '.join(MART_COLUMNS)} FROM mart"

VALIDATION_REJECTS_SQL = f"""WITH {PARSED}
SELECT row_id, source_file, line_no, reasons FROM checked WHERE len(reasons) > 0"""

QUALITY_RATE_SQL = f"""WITH {PARSED}
SELECT count(*) AS total, count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
  count(*) FILTER (WHERE len(reasons) = 0) AS valid, (SELECT count(*) FROM mart) AS vehicles,
  100.0 * count(*) FILTER (WHERE len(reasons) = 0) / nullif(count(*), 0) AS quality_pct
FROM checked"""

FIELD_AVAILABILITY_SQL = "WITH p AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS field, {i + 1} AS field_order, 100.0 * count({_t(c)}) / count(*) AS pct FROM ev_rows"
    for i, c in enumerate(CSV_FIELDS)
) + """
)
SELECT field, field_order, pct, CASE WHEN pct > 80 THEN 'green' WHEN pct > 50 THEN 'orange' ELSE 'red' END AS grade FROM p"""

ADOPTION_GROWTH_SQL = f"""WITH {PARSED},
c AS (SELECT count(*) FILTER (WHERE model_year = 2018) AS s, count(*) FILTER (WHERE model_year = 2023) AS e FROM mart)
SELECT 2018 AS start_year, 2023 AS end_year, s AS start_count, e AS end_count,
  CASE WHEN s = 0 THEN NULL ELSE 100.0 * (e - s) / s END AS growth_pct FROM c"""

RANGE_BY_MODEL_YEAR_SQL = f"""WITH {PARSED}
SELECT model_year, count(*) AS n, avg(electric_range) AS mean_range FROM mart
WHERE electric_range > 0 AND model_year IS NOT NULL GROUP BY model_year"""

TOP_MAKES_SQL = f"""WITH {PARSED}
SELECT make, count(*) AS vehicles, CAST(row_number() OVER (ORDER BY count(*) DESC, make) AS INTEGER) AS rank
FROM mart WHERE make IS NOT NULL GROUP BY make ORDER BY vehicles DESC, make LIMIT 10"""

COUNTY_SHARE_SQL = f"""WITH {PARSED}
SELECT county, count(*) AS vehicles, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM mart WHERE county IS NOT NULL GROUP BY county"""

TYPE_BY_MODEL_YEAR_SQL = f"""WITH {PARSED}
SELECT model_year, ev_type, count(*) AS vehicles FROM mart
WHERE model_year IS NOT NULL AND ev_type IS NOT NULL GROUP BY ALL"""

RANGE_HISTOGRAM_SQL = f"""WITH {PARSED},
v AS (SELECT CAST(electric_range AS DOUBLE) AS x FROM mart WHERE electric_range > 0),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0
),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS bin_lo,
         CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS bin_hi
  FROM b, range(20) t(i)
)
SELECT bin, bin_lo, bin_hi, count(v.x) AS vehicles
FROM bins LEFT JOIN v ON v.x >= bin_lo AND (v.x < bin_hi OR (bin = 19 AND v.x <= bin_hi)) GROUP BY ALL"""

UTILITY_SHARE_SQL = f"""WITH {PARSED},
served AS (
  SELECT dol_vehicle_id, nullif(regexp_replace(u, '^{_WS}+|{_WS}+$', '', 'g'), '') AS utility
  FROM mart, unnest(string_split(electric_utility, '||')) t(u) WHERE electric_utility IS NOT NULL
)
SELECT utility, count(DISTINCT dol_vehicle_id) AS vehicles,
  100.0 * count(DISTINCT dol_vehicle_id) / (SELECT count(*) FROM mart WHERE electric_utility IS NOT NULL) AS pct
FROM served WHERE utility IS NOT NULL GROUP BY utility"""

MAKE_MODEL_RANGES_SQL = f"""WITH {PARSED}
SELECT make, model, count(*) AS n, avg(electric_range) AS mean_range, median(electric_range) AS median_range
FROM mart WHERE electric_range > 0 AND make IS NOT NULL AND model IS NOT NULL GROUP BY ALL"""

REGISTRATION_HISTORY_SQL = f"""WITH {PARSED},
versions AS (
  SELECT vid, modified, {{'a': county, 'b': city, 'c': postal_code}} AS place FROM checked WHERE len(reasons) = 0
  QUALIFY row_number() OVER (PARTITION BY vid, modified ORDER BY source_file DESC, line_no DESC) = 1
),
moves AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY vid ORDER BY modified)
  QUALIFY row_number() OVER w = 1 OR place IS DISTINCT FROM lag(place) OVER w
)
SELECT vid AS dol_vehicle_id, CAST(row_number() OVER w AS INTEGER) AS period_no, place.a AS county, place.b AS city,
  place.c AS postal_code, modified AS valid_from, lead(modified) OVER w AS valid_to, lead(modified) OVER w IS NULL AS is_current
FROM moves WINDOW w AS (PARTITION BY vid ORDER BY modified)"""

# Loads every file by itself: the kept row of each vehicle after a file, and after the one before.
LOAD_REPORT_SQL = f"""WITH {PARSED},
files AS (SELECT DISTINCT source_file AS f FROM ev_rows),
kept AS (
  SELECT f, vid, source_file AS supplier FROM files JOIN checked ON source_file <= f AND len(reasons) = 0
  QUALIFY row_number() OVER (PARTITION BY f, vid ORDER BY modified DESC, source_file DESC, line_no DESC) = 1
),
present AS (
  SELECT c.source_file AS f, c.vid, k.supplier, EXISTS (
    FROM checked e WHERE e.vid = c.vid AND len(e.reasons) = 0 AND e.source_file < c.source_file) AS known
  FROM (SELECT DISTINCT source_file, vid FROM checked WHERE len(reasons) = 0) c JOIN kept k ON k.f = c.source_file AND k.vid = c.vid
),
vehicles AS (
  SELECT f, count(*) FILTER (WHERE NOT known) AS inserted, count(*) FILTER (WHERE known AND supplier = f) AS updated,
    count(*) FILTER (WHERE known AND supplier <> f) AS stale FROM present GROUP BY f
)
SELECT source_file, count(*) AS "rows", count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
  coalesce(any_value(inserted), 0) AS inserted, coalesce(any_value(updated), 0) AS updated, coalesce(any_value(stale), 0) AS stale
FROM checked LEFT JOIN vehicles ON f = source_file GROUP BY source_file"""

# Places every vehicle at every month's end, and compares each end with the one before.
FLEET_TIMELINE_SQL = f"""WITH {PARSED},
good AS (
  SELECT vid, modified, source_file, line_no, CAST(date_trunc('month', modified) AS DATE) AS m,
    {{'a': coalesce(county, 'Unknown'), 'b': coalesce(city, 'Unknown')}} AS place FROM checked WHERE len(reasons) = 0
),
months AS (SELECT DISTINCT m FROM good),
ends AS (
  SELECT months.m, vid, place FROM months JOIN good ON good.m <= months.m
  QUALIFY row_number() OVER (PARTITION BY months.m, vid ORDER BY modified DESC, source_file DESC, line_no DESC) = 1
),
steps AS (SELECT m, vid, place, lag(place) OVER (PARTITION BY vid ORDER BY m) AS before FROM ends),
here AS (
  SELECT m, place, count(*) FILTER (WHERE before IS NULL) AS added, count(*) FILTER (WHERE before <> place) AS moved_in, count(*) AS vehicles
  FROM steps GROUP BY ALL
),
gone AS (SELECT m, before AS place, count(*) AS moved_out FROM steps WHERE before <> place GROUP BY ALL)
SELECT m AS month, place.a AS county, place.b AS city, coalesce(added, 0) AS added, coalesce(moved_in, 0) AS moved_in,
  coalesce(moved_out, 0) AS moved_out, coalesce(vehicles, 0) AS vehicles
FROM here FULL JOIN gone USING (m, place) WHERE coalesce(added, 0) + coalesce(moved_in, 0) + coalesce(moved_out, 0) > 0"""
