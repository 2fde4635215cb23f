"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

from yieldmill.history.plain_sql import FACTORS, POSITIVE_VALUES, UNIT_VALUES
from yieldmill.ingest.plain_sql import LATEST_CHANGES, MERGED_VALUES

FUND_UNIVERSE = """
SELECT DISTINCT b.inner_code AS fund_code, m.related_code
FROM fund_basic_info b
JOIN secu_map m ON m.inner_code = b.inner_code
WHERE m.related_code IN (SELECT inner_code FROM fund_archives WHERE fund_type <> '1109')
  AND m.related_code IN (SELECT inner_code FROM fund_attach WHERE type_code <> '55')
"""

CODE_SUBSTITUTION = f"""
WITH supplied AS (
    SELECT fund_code, related_code,
           coalesce(min(related_inner_code) FILTER (establishment_date IS NULL), related_code) AS code
    FROM ({FUND_UNIVERSE}) JOIN fund_archives a ON a.inner_code = related_code
    LEFT JOIN code_relationship r ON r.inner_code = related_code GROUP BY fund_code, related_code)
SELECT *, code <> related_code AS substituted FROM supplied
"""


def _build_period_returns_sql(
    periods: str, values: str = UNIT_VALUES, factors: str = FACTORS
) -> str:
    """`periods(inner_code, nominal_start, period_end, ...)` with the start, the lookups and the return."""
    return f"""
    WITH v AS ({values}), f AS ({factors}),
    bounded AS (
        SELECT p.*, par_value, greatest(nominal_start, a.establishment_date) AS period_start
        FROM ({periods}) p JOIN issue_listing USING (inner_code) LEFT JOIN fund_archives a USING (inner_code)
        WHERE par_value IS NOT NULL),
    looked_up AS (
        SELECT p.*, vs.end_date AS start_value_date, ve.end_date AS end_value_date,
               fs.ex_divi_date AS start_factor_date, fe.ex_divi_date AS end_factor_date,
               coalesce(vs.unit_nv::DOUBLE, par_value::DOUBLE) AS nv_start,
               coalesce(ve.unit_nv::DOUBLE, par_value::DOUBLE) AS nv_end,
               nv_start * coalesce(fs.factor, 1) AS adj_start, nv_end * coalesce(fe.factor, 1) AS adj_end
        FROM bounded p
        ASOF LEFT JOIN v vs ON p.inner_code = vs.inner_code AND period_start >= vs.end_date
        ASOF LEFT JOIN v ve ON p.inner_code = ve.inner_code AND period_end >= ve.end_date
        ASOF LEFT JOIN f fs ON p.inner_code = fs.inner_code AND period_start >= fs.ex_divi_date
        ASOF LEFT JOIN f fe ON p.inner_code = fe.inner_code AND period_end >= fe.ex_divi_date)
    SELECT *, adj_end / nullif(adj_start, 0) - 1 AS ret FROM looked_up
    """


def _build_fund_returns_sql(
    labels: str, start: str, values: str = UNIT_VALUES, factors: str = FACTORS
) -> str:
    """Every fund's return for each `label` in a list, from `start` up to its code's latest value."""
    periods = f"""
    SELECT inner_code, label, period_end, {start} AS nominal_start
    FROM (SELECT inner_code, min(end_date) AS first_date, max(end_date) AS period_end, unnest({labels}) AS label
          FROM v GROUP BY inner_code)
    LEFT JOIN fund_archives USING (inner_code)
    """
    return f"""
    SELECT * FROM (SELECT DISTINCT fund_code, code FROM ({CODE_SUBSTITUTION}))
    JOIN ({_build_period_returns_sql(periods, values, factors)}) ON inner_code = code
    """


_LOOK_BACK_START = "period_end - to_months(label)"
_ONE_MONTH_RETURNS = _build_fund_returns_sql("[1]", _LOOK_BACK_START)

PERIOD_RETURN = f"SELECT fund_code, code, period_start, period_end, adj_start, adj_end, ret FROM ({_ONE_MONTH_RETURNS})"

PUBLISHED_RETURNS = f"""
SELECT fund_code::VARCHAR AS field, first(ret ORDER BY code) AS ret FROM ({PERIOD_RETURN}) GROUP BY ALL
"""

PERIOD_BOUNDS = """
WITH ends AS (
    SELECT inner_code, max(end_date) AS period_end, max(end_date) - INTERVAL 12 MONTH - INTERVAL 1 DAY AS nominal_start
    FROM net_value GROUP BY ALL)
SELECT ends.*, CASE WHEN establishment_date > nominal_start THEN establishment_date ELSE nominal_start END
           AS period_start, coalesce(establishment_date > nominal_start, false) AS clamped
FROM ends LEFT JOIN fund_archives USING (inner_code)
"""

TRAILING_RETURNS = f"""
SELECT fund_code, code, label AS months, period_start, period_end, period_start > nominal_start AS clamped, ret
FROM ({_build_fund_returns_sql("[1, 3, 6, 12, 24, 36]", _LOOK_BACK_START)})
"""

_TO_DATE_START = """
CASE WHEN label = 'inception' THEN coalesce(establishment_date, first_date)
     ELSE date_trunc(replace(label, 'inception', 'day'), period_end)::TIMESTAMP - INTERVAL 1 MICROSECOND END
"""

TO_DATE_RETURNS = f"""
SELECT fund_code, code, label AS span, period_start, period_end, ret,
       CASE WHEN n_days >= 365 AND ret > -1 THEN pow(1 + ret, 365 / n_days) - 1 END AS annual_ret
FROM (SELECT *, period_end::DATE - period_start::DATE AS n_days
      FROM ({_build_fund_returns_sql("['month', 'quarter', 'year', 'inception']", _TO_DATE_START)}))
"""

RETURN_TRACE = f"""
SELECT fund_code, code, start_value_date, end_value_date, start_factor_date, end_factor_date,
       (SELECT count(*) FROM trading_calendar
        WHERE is_open AND calendar_date > period_end::DATE AND calendar_date <= DATE '2024-05-31')::INT AS stale_days
FROM ({_ONE_MONTH_RETURNS})
"""

_REQUESTED_PERIODS = """
SELECT DISTINCT request_id, inner_code, start_date AS nominal_start, end_date AS period_end
FROM return_request WHERE start_date <= end_date AND inner_code IN (SELECT inner_code FROM v)
"""

REQUEST_RETURNS = f"""
SELECT request_id,
       CASE WHEN r.inner_code IS NULL OR (start_date <= end_date) IS NOT TRUE THEN 'bad_request'
            WHEN r.inner_code NOT IN (SELECT inner_code FROM ({UNIT_VALUES})) THEN 'no_value'
            WHEN par_value IS NULL THEN 'no_par' ELSE 'ok' END AS status, adj_start, adj_end, ret
FROM (SELECT DISTINCT * FROM return_request) r LEFT JOIN ({_build_period_returns_sql(_REQUESTED_PERIODS)}) USING (request_id)
"""

_ALL_PERIODS_SQL = "SELECT inner_code, end_date - INTERVAL 1 MONTH AS nominal_start, end_date AS period_end FROM v"

ROLLING_RETURNS = f"""
SELECT inner_code, period_end, period_start, adj_start, adj_end, ret FROM ({_build_period_returns_sql(_ALL_PERIODS_SQL)})
"""

RETURNS_AFTER_CHANGES = _build_fund_returns_sql("[1]", _LOOK_BACK_START, MERGED_VALUES)

REFRESHED_RETURNS = f"""
SELECT fund_code, code,
       CASE WHEN b.period_end IS NULL THEN 'added' WHEN a.period_end IS NULL THEN 'removed'
            WHEN code IN (SELECT inner_code FROM ({LATEST_CHANGES})) THEN 'refreshed' ELSE 'kept' END AS action,
       b.ret AS old_ret, a.period_end, a.ret
FROM ({PERIOD_RETURN}) b FULL JOIN ({RETURNS_AFTER_CHANGES}) a USING (fund_code, code)
"""

RETURN_ATTRIBUTION = f"""
SELECT fund_code, code, period_start, period_end, ret, nv_end / nullif(nv_start, 0) - 1 AS price_ret,
       ret - price_ret AS payout_ret
FROM ({_build_fund_returns_sql("[12]", _LOOK_BACK_START)})
"""


def _year_start_returns_sql(condition: str) -> str:
    """The one-month returns up to the start of 2024, from the values and factors that meet a condition."""
    values = f"""
    SELECT inner_code, end_date, max(unit_nv) AS unit_nv FROM net_value
    WHERE end_date <= DATE '2024-01-01' AND unit_nv IS NOT NULL AND {condition} GROUP BY ALL
    """
    factors = f"""
    SELECT inner_code, ex_divi_date, max(growth_rate_factor) AS factor FROM adjusting_factor
    WHERE ex_divi_date IS NOT NULL AND isfinite(growth_rate_factor) AND {condition} GROUP BY ALL
    """
    return _build_fund_returns_sql("[1]", _LOOK_BACK_START, values, factors)


RESTATED_RETURNS = f"""
SELECT fund_code, code, k.period_end AS known_end, k.ret AS known_ret, f.period_end AS final_end, f.ret AS final_ret,
       k.ret IS DISTINCT FROM f.ret AS restated
FROM ({_year_start_returns_sql("true")}) f
LEFT JOIN ({_year_start_returns_sql("update_time <= DATE '2024-01-01'")}) k USING (fund_code, code)
"""

PERIOD_EXTREMES = f"""
WITH history AS (
    SELECT *, lead(end_date, 1, 'infinity') OVER (PARTITION BY inner_code ORDER BY end_date) AS next_date
    FROM ({POSITIVE_VALUES})),
paths AS (
    SELECT request_id, h.end_date, adjusted,
           1 - adjusted / max(adjusted) OVER (PARTITION BY request_id ORDER BY h.end_date) AS fall
    FROM (SELECT DISTINCT * FROM return_request) r LEFT JOIN history h
      ON r.inner_code = h.inner_code AND start_date <= r.end_date
     AND next_date > start_date AND h.end_date <= r.end_date)
SELECT request_id, count(adjusted) AS n_values,
       min(adjusted) AS low_value, first(end_date ORDER BY adjusted, end_date) AS low_date,
       max(adjusted) AS high_value, first(end_date ORDER BY adjusted DESC, end_date) AS high_date,
       max(fall) AS worst_fall
FROM paths GROUP BY ALL
"""
