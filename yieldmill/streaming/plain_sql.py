"""Reference SQL (DuckDB dialect) for the results the streaming jobs converge to. Tests compare against it."""

from yieldmill.history.plain_sql import ADJUSTED_VALUES, UNIT_VALUES

LATEST_VALUES = f"""
SELECT inner_code, max(end_date) AS end_date, arg_max(unit_nv, end_date) AS unit_nv FROM ({UNIT_VALUES}) GROUP BY ALL
"""

DAILY_INTAKE = """
SELECT update_time::DATE AS intake_day, provider, count(*) AS n_rows, count(DISTINCT inner_code) AS n_codes,
       count(*) FILTER (end_date IS NULL OR unit_nv IS NULL) AS n_unusable,
       count(*) FILTER (update_time > end_date + INTERVAL 72 HOUR) AS n_late
FROM net_value GROUP BY ALL
"""

ADJUSTED_HISTORY = f"SELECT * EXCLUDE (factor_date) FROM ({ADJUSTED_VALUES})"
