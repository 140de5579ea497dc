"""Reference SQL (DuckDB dialect) for the wells queries, used to test the Spark plans.

Each constant is one SELECT over the input tables registered as views under their own
names.  The shared staged-document resolution is written once as CTE text and reused.
"""

from __future__ import annotations

from stratum.plans import wells as W

# White space as Python's str.split() sees it, for RE2 (whose \s is ASCII only).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NUM_INF = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
_ALL_KEYS = W.ID_ALIASES + W.ALL_FIELD_ALIASES


def _entry(key: str) -> str:
    return f"list_filter(attrs, lambda a: a.key = '{key}')[1]"


def _truthy(e: str) -> str:
    return (
        f"(CASE WHEN {e}.kind IN ('int', 'float') THEN coalesce(TRY_CAST({e}.text AS DOUBLE) <> 0, false) "
        f"WHEN {e}.kind = 'string' THEN coalesce(length({e}.text) > 0, false) "
        f"WHEN {e}.kind = 'bool' THEN coalesce({e}.text = 'true', false) ELSE false END)"
    )


def _col(key: str) -> str:
    """Column holding the entry ``key``; numbered, since SQL names ignore case."""
    return f"e{_ALL_KEYS.index(key)}"


def _resolve(aliases) -> str:
    cols = [_col(k) for k in aliases]
    whens = " ".join(f"WHEN {_truthy(c)} THEN {c}" for c in cols[:-1])
    return f"(CASE {whens} ELSE {cols[-1]} END)" if whens else cols[-1]


def _coordinate(aliases, key: str) -> str:
    whens = " ".join(f"WHEN {_truthy(_col(k))} THEN {_col(k)}.text" for k in aliases)
    return f"(CASE {whens} ELSE list_filter(geometry, lambda g: g.key = '{key}')[1].text END)"


def _clean(t: str) -> str:
    collapsed = f"trim(regexp_replace({t}, '{_WS}+', ' ', 'g'))"
    return f"(CASE WHEN {collapsed} = '' OR lower({collapsed}) IN ('none', 'null', 'n/a', 'na') THEN NULL ELSE {collapsed} END)"


def _strip(t: str) -> str:
    return f"regexp_replace({t}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(t: str, inf: bool = False) -> str:
    pattern = _NUM_INF if inf else _NUM
    s = _strip(t)
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN CAST({s} AS DOUBLE) END)"


def _dec(x: str, p: int, s: int) -> str:
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


def _cut(t: str, n: int) -> str:
    return f"trim(substr({t}, 1, {n}))"


_ENTRIES = ",\n    ".join(f"{_entry(k)} AS {_col(k)}" for k in _ALL_KEYS)

DOCS_CTE = f"""
entries AS (
  SELECT ingest_seq, geometry,
    {_ENTRIES}
  FROM well_docs
),
ids AS (
  SELECT *, {_clean(_resolve(W.ID_ALIASES) + '.text')} AS well_id FROM entries
),
firsts AS (
  SELECT * FROM ids WHERE well_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY ingest_seq) = 1
),
r1 AS (
  SELECT ingest_seq, well_id,
    {_clean(_resolve(W.SOURCE_NAME_ALIASES) + '.text')} AS c_source_name,
    {_clean(_resolve(W.SOURCE_TYPE_ALIASES) + '.text')} AS c_source_type,
    {_clean(_resolve(W.COUNTY_ALIASES) + '.text')} AS c_county,
    {_clean(_resolve(W.TOWNLAND_ALIASES) + '.text')} AS c_townland,
    {_clean(_resolve(W.ABSTRACTION_ALIASES) + '.text')} AS c_abstraction,
    {_clean(_resolve(W.ACCURACY_ALIASES) + '.text')} AS c_accuracy,
    {_number(_resolve(W.HOLE_DEPTH_ALIASES) + '.text')} AS hole_raw,
    {_number(_resolve(W.BEDROCK_DEPTH_ALIASES) + '.text')} AS bedrock_raw,
    {_number(_resolve(W.DRILL_DATE_ALIASES) + '.text')} AS drill_ms,
    {_number(_resolve(W.YIELD_ALIASES) + '.text', inf=True)} AS yield_any,
    {_number(_coordinate(W.X_ALIASES, 'x'))} AS x_raw,
    {_number(_coordinate(W.Y_ALIASES, 'y'))} AS y_raw
  FROM firsts
),
r2 AS (
  SELECT *,
    CASE WHEN hole_raw BETWEEN 0 AND 5000 THEN hole_raw END AS hole,
    CASE WHEN bedrock_raw BETWEEN 0 AND 1000 THEN bedrock_raw END AS bedrock,
    CASE WHEN drill_ms >= {W.numbers.EPOCH_MS_MIN} AND drill_ms < {W.numbers.EPOCH_MS_END}
         THEN year(DATE '1970-01-01' + CAST(floor(drill_ms / 86400000) AS INTEGER)) END AS drill_year,
    CASE WHEN isinf(yield_any) THEN NULL ELSE yield_any END AS yield_v,
    (x_raw IS NOT NULL AND y_raw IS NOT NULL AND x_raw <> 0 AND y_raw <> 0) AS both_given,
    (x_raw > 0 AND x_raw < 1000000 AND y_raw > 0 AND y_raw < 1200000) AS in_box
  FROM r1
),
prepared AS (
  SELECT ingest_seq, well_id,
    coalesce({_cut('c_source_name', 255)}, 'Unknown') AS source_name,
    coalesce(c_source_type, 'Unknown') AS source_type,
    coalesce(c_county, 'Unknown') AS county,
    c_county IS NULL AS missing_county,
    {_cut('c_townland', 255)} AS townland,
    coalesce({_cut('c_abstraction', 100)}, 'Unknown') AS abstraction_purpose,
    coalesce(c_accuracy, 'Unknown') AS location_accuracy,
    {_dec('coalesce(hole, 0.0)', 8, 2)} AS hole_depth_m,
    {_dec('coalesce(bedrock, 0.0)', 8, 2)} AS depth_to_bedrock_m,
    (hole_raw IS NOT NULL AND hole IS NULL) AS invalid_depth,
    (hole IS NOT NULL OR bedrock IS NOT NULL) AS has_depth_data,
    drill_year,
    {_dec('coalesce(yield_v, 0.0)', 10, 2)} AS yield_m3_day,
    CASE WHEN yield_v IS NULL THEN 'Unknown' WHEN yield_v < 10 THEN 'Low (<10 m³/day)'
         WHEN yield_v < 100 THEN 'Medium (10-100 m³/day)' WHEN yield_v < 500 THEN 'High (100-500 m³/day)'
         ELSE 'Very High (500+ m³/day)' END AS yield_category,
    yield_v IS NOT NULL AS has_yield_data,
    CASE WHEN both_given AND NOT in_box THEN NULL ELSE x_raw END AS x_v,
    CASE WHEN both_given AND NOT in_box THEN NULL ELSE y_raw END AS y_v,
    coalesce(both_given AND in_box, false) AS has_location_data,
    coalesce(both_given AND NOT coalesce(in_box, false), false) AS invalid_coordinates,
    c_source_type, c_county, c_accuracy, yield_any,
    c_townland
  FROM r2
),
scored AS (
  SELECT *,
    {_dec('x_v', 12, 4)} AS coord_x,
    {_dec('y_v', 12, 4)} AS coord_y,
    CAST(least(100, 45 + 20 + 5 + (CASE WHEN x_v IS NOT NULL THEN 10 ELSE 0 END)
      + (CASE WHEN y_v IS NOT NULL THEN 10 ELSE 0 END) + (CASE WHEN drill_year IS NOT NULL THEN 5 ELSE 0 END)
      + (CASE WHEN townland IS NOT NULL THEN 5 ELSE 0 END)) AS INTEGER) AS data_completeness_score,
    list_sort(list_filter([
      CASE WHEN length(c_source_type) > 50 THEN 'source_type_too_long' END,
      CASE WHEN length(c_county) > 100 THEN 'county_too_long' END,
      CASE WHEN length(c_accuracy) > 50 THEN 'location_accuracy_too_long' END,
      CASE WHEN yield_any < 0 THEN 'negative_yield' END,
      CASE WHEN yield_any >= 1e8 THEN 'yield_overflow' END,
      CASE WHEN abs(x_v) >= 1e8 OR abs(y_v) >= 1e8 THEN 'coordinate_overflow' END
    ], lambda r: r IS NOT NULL)) AS reasons
  FROM prepared
)"""

ID_DEDUPE_SQL = f"""
WITH {DOCS_CTE.split("firsts AS")[0].rstrip().rstrip(",")}
SELECT ingest_seq, well_id,
  CASE WHEN well_id IS NULL THEN 'missing_key'
       WHEN ingest_seq = min(ingest_seq) OVER (PARTITION BY well_id) THEN 'first' ELSE 'duplicate' END AS status
FROM ids
"""

TEXT_FIELDS_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, source_name, source_type, county, townland, abstraction_purpose, location_accuracy, missing_county
FROM scored"""

DEPTH_RANGES_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, hole_depth_m, depth_to_bedrock_m, invalid_depth, has_depth_data FROM scored"""

YIELD_BAND_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, yield_m3_day, yield_category, has_yield_data FROM scored"""

COORDINATE_CHECK_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, coord_x, coord_y, has_location_data, invalid_coordinates FROM scored"""

COMPLETENESS_SCORE_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, data_completeness_score FROM scored"""

DRILL_YEAR_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, drill_year FROM scored"""

VALIDATION_REJECTS_SQL = f"""WITH {DOCS_CTE}
SELECT ingest_seq, well_id, reasons FROM scored WHERE len(reasons) > 0"""

QUARANTINE_REASONS_SQL = f"""WITH {DOCS_CTE},
rejected AS (SELECT unnest(reasons) AS reason FROM scored),
known(name) AS (VALUES ('source_type_too_long'), ('county_too_long'), ('location_accuracy_too_long'),
  ('negative_yield'), ('yield_overflow'), ('coordinate_overflow'))
SELECT name AS reason, count(reason) AS docs FROM known LEFT JOIN rejected ON reason = name GROUP BY name"""

TRANSFORM_STATS_SQL = f"""WITH {DOCS_CTE},
raw AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE well_id IS NULL) AS missing_well_id,
         count(well_id) - count(DISTINCT well_id) AS duplicates
  FROM ids
),
f AS (
  SELECT count(*) FILTER (WHERE len(reasons) > 0) AS validation_errors,
         count(*) FILTER (WHERE len(reasons) = 0) AS valid,
         count(*) FILTER (WHERE missing_county) AS missing_county,
         count(*) FILTER (WHERE invalid_depth) AS invalid_depth,
         count(*) FILTER (WHERE invalid_coordinates) AS invalid_coordinates,
         count(*) FILTER (WHERE has_yield_data) AS has_yield,
         count(*) FILTER (WHERE has_depth_data) AS has_depth
  FROM scored
)
SELECT total, valid, missing_well_id, duplicates, validation_errors, missing_county, invalid_depth,
       invalid_coordinates, has_yield, has_depth
FROM raw, f"""

QUALITY_RATE_SQL = f"""WITH {DOCS_CTE}
SELECT (SELECT count(*) FROM well_docs) AS total, count(*) AS valid,
       100.0 * count(*) / nullif((SELECT count(*) FROM well_docs), 0) AS quality_pct
FROM scored WHERE len(reasons) = 0"""

TRUNCATED_ID_COLLISIONS_SQL = f"""WITH {DOCS_CTE}
SELECT trim(substr(well_id, 1, 100)) AS stored_id, count(*) AS docs, max(ingest_seq) AS winner_seq
FROM firsts GROUP BY 1 HAVING count(*) >= 2"""

RAW_TOP_COUNTIES_SQL = f"""WITH {DOCS_CTE},
kept AS (
  SELECT * FROM scored WHERE len(reasons) = 0
  QUALIFY row_number() OVER (PARTITION BY trim(substr(well_id, 1, 100)) ORDER BY ingest_seq DESC) = 1
)
SELECT county, count(*) AS wells, CAST(row_number() OVER (ORDER BY count(*) DESC, county) AS INTEGER) AS rank
FROM kept GROUP BY county ORDER BY wells DESC, county LIMIT 10"""

KEY_SPELLINGS_SQL = """SELECT key, count(*) AS docs FROM (SELECT DISTINCT ingest_seq, unnest(attrs).key AS key FROM well_docs)
GROUP BY key"""
