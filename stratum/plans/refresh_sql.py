"""Reference SQL (DuckDB dialect) for the cross-data-set row counts, used in tests."""

from __future__ import annotations

from stratum.plans import ev_sql, indicators_sql

ROW_COUNTS_SQL = f"""WITH {ev_sql.PARSED}, {indicators_sql.MART.replace("mart AS", "indicator_mart AS", 1)}
SELECT 'well_docs' AS dataset, (SELECT count(*) FROM well_docs) AS rows
UNION ALL SELECT 'well_mart', (SELECT count(*) FROM well_mart)
UNION ALL SELECT 'indicator_mart', (SELECT count(*) FROM indicator_mart)
UNION ALL SELECT 'ev_mart', (SELECT count(*) FROM mart)"""
