"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

UNIT_VALUES = """
SELECT inner_code, end_date, max(unit_nv) AS unit_nv
FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY ALL
"""

FACTORS = """
SELECT inner_code, ex_divi_date, max(growth_rate_factor) AS factor
FROM adjusting_factor WHERE ex_divi_date IS NOT NULL AND isfinite(growth_rate_factor) GROUP BY ALL
"""

ADJUSTED_VALUES = f"""
SELECT v.inner_code, end_date, unit_nv, ex_divi_date AS factor_date, coalesce(f.factor, 1) AS factor,
       unit_nv::DOUBLE * coalesce(f.factor, 1) AS adjusted
FROM ({UNIT_VALUES}) v ASOF LEFT JOIN ({FACTORS}) f ON v.inner_code = f.inner_code AND end_date >= ex_divi_date
"""

POSITIVE_VALUES = (
    f"SELECT inner_code, end_date, adjusted FROM ({ADJUSTED_VALUES}) WHERE adjusted > 0"
)

DAILY_RETURNS = f"""
WITH closes AS (
    SELECT inner_code, end_date::DATE AS value_day, arg_max(adjusted, end_date) AS adj_close
    FROM ({POSITIVE_VALUES}) GROUP BY ALL)
SELECT *, lag(value_day) OVER w AS prev_day, adj_close / lag(adj_close) OVER w - 1 AS ret,
       adj_close / first_value(adj_close) OVER w - 1 AS cumulative_ret
FROM closes WINDOW w AS (PARTITION BY inner_code ORDER BY value_day)
"""

MONTHLY_CLOSES = f"""
SELECT inner_code, date_trunc('month', end_date)::DATE AS month_start, arg_max(adjusted, end_date) AS adj_close
FROM ({POSITIVE_VALUES}) GROUP BY ALL
"""

MONTHLY_RETURNS = f"""
WITH closes AS ({MONTHLY_CLOSES})
SELECT c.inner_code, c.month_start, c.adj_close / p.adj_close - 1 AS ret
FROM closes c JOIN closes p ON c.inner_code = p.inner_code AND c.month_start = p.month_start + INTERVAL 1 MONTH
"""

CALENDAR_RETURNS = f"""
WITH labelled AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain, unnest([1, 3, 12]) AS n_months
    FROM ({POSITIVE_VALUES})),
closes AS (
    SELECT inner_code, grain, n_months, date_trunc(grain, end_date)::DATE AS first_day,
           max(end_date) AS close_date, arg_max(adjusted, end_date) AS adj_close
    FROM labelled GROUP BY ALL)
SELECT c.* EXCLUDE (n_months), c.adj_close / p.adj_close - 1 AS ret
FROM closes c LEFT JOIN closes p
  ON c.inner_code = p.inner_code AND c.grain = p.grain AND c.first_day = p.first_day + to_months(p.n_months)
"""

LATEST_NET_VALUE = """
SELECT inner_code, row_id, end_date, unit_nv, provider, update_time FROM net_value
QUALIFY row_number() OVER (
    PARTITION BY inner_code ORDER BY end_date DESC NULLS LAST, unit_nv DESC NULLS LAST, row_id DESC) = 1
"""

VALUE_AS_OF = f"""
SELECT request_id, r.inner_code, v.end_date AS value_date,
       coalesce(unit_nv::DOUBLE, par_value::DOUBLE) AS unit_value,
       CASE WHEN unit_nv IS NOT NULL THEN 'value' WHEN par_value IS NOT NULL THEN 'par' ELSE 'none' END AS basis
FROM (SELECT DISTINCT * FROM return_request) r
ASOF LEFT JOIN ({UNIT_VALUES}) v ON r.inner_code = v.inner_code AND r.end_date >= v.end_date
LEFT JOIN issue_listing i ON i.inner_code = r.inner_code
"""

VALUE_AS_KNOWN = """
WITH picks AS (
    SELECT request_id,
           max({'d': v.end_date, 'v': unit_nv}) FILTER (update_time <= requested_at) AS seen,
           max({'d': v.end_date, 'v': unit_nv}) FILTER (unit_nv IS NOT NULL) AS today
    FROM return_request r LEFT JOIN (SELECT * FROM net_value WHERE unit_nv IS NOT NULL) v
      ON r.inner_code = v.inner_code AND v.end_date <= r.end_date
    GROUP BY ALL)
SELECT request_id, seen.d AS known_date, seen.v AS known_nv, today.d AS final_date, today.v AS final_nv,
       seen IS DISTINCT FROM today AS revised
FROM picks
"""

VALUE_VERSIONS = """
WITH deliveries AS (
    SELECT inner_code, end_date, update_time, max(unit_nv) AS unit_nv
    FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY ALL),
starts AS (
    SELECT * FROM deliveries
    QUALIFY unit_nv IS DISTINCT FROM lag(unit_nv) OVER (PARTITION BY inner_code, end_date ORDER BY update_time))
SELECT inner_code, end_date, (row_number() OVER w)::INT AS version_no, unit_nv, update_time AS valid_from,
       lead(update_time) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY inner_code, end_date ORDER BY update_time)
QUALIFY count(*) OVER (PARTITION BY inner_code, end_date) > 1
"""

DAILY_FILLED_VALUES = f"""
WITH v AS ({UNIT_VALUES}),
spans AS (SELECT inner_code, min(end_date)::DATE AS first_day, max(end_date)::DATE AS last_day FROM v GROUP BY ALL),
open_days AS (
    SELECT inner_code, calendar_date
    FROM spans JOIN trading_calendar ON is_open AND calendar_date BETWEEN first_day AND last_day)
SELECT d.inner_code, calendar_date, end_date AS value_date, unit_nv, (calendar_date - end_date::DATE)::INT AS age_days
FROM open_days d ASOF JOIN v ON d.inner_code = v.inner_code AND calendar_date + INTERVAL 1 DAY > end_date
"""

PAYOUT_EVENTS = f"""
WITH steps AS (
    SELECT inner_code, ex_divi_date, lead(ex_divi_date) OVER w AS valid_to, factor,
           factor / nullif(lag(factor, 1, 1) OVER w, 0) AS step
    FROM ({FACTORS}) WINDOW w AS (PARTITION BY inner_code ORDER BY ex_divi_date))
SELECT s.*, unit_nv AS nv_before, unit_nv::DOUBLE * (1 - 1 / nullif(step, 0)) AS implied_payout
FROM steps s ASOF LEFT JOIN ({UNIT_VALUES}) v ON s.inner_code = v.inner_code AND ex_divi_date > end_date
"""

WEEKLY_BARS = """
SELECT inner_code, date_trunc('week', end_date)::DATE AS week_start,
       first(unit_nv ORDER BY end_date, unit_nv DESC) AS open_value,
       max(unit_nv) AS high_value, min(unit_nv) AS low_value,
       first(unit_nv ORDER BY end_date DESC, unit_nv DESC) AS close_value, count(*) AS n_rows
FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY ALL
"""

HISTORY_HASHES = f"""
SELECT 'nv:' || inner_code AS hash_name, strftime(end_date, '%Y-%m-%d') AS field,
       arg_max(unit_nv, end_date)::VARCHAR AS value
FROM ({UNIT_VALUES}) GROUP BY ALL
"""

ARCHIVE_LINES = r"""
SELECT inner_code, array_to_string([
    coalesce(replace(replace(replace(replace(cell, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
    FOR cell IN [inner_code::VARCHAR, fund_type, strftime(establishment_date, '%Y-%m-%d %H:%M:%S.%f'),
                 manager_id::VARCHAR, objective]], chr(9)) AS line
FROM fund_archives
"""
