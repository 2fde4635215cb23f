"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

from yieldmill.history.plain_sql import DAILY_RETURNS, MONTHLY_RETURNS, POSITIVE_VALUES
from yieldmill.returns.plain_sql import PERIOD_RETURN

RETURNS_WITH_FUND_TYPE = f"""
SELECT inner_code, month_start, ret, fund_type
FROM ({MONTHLY_RETURNS}) JOIN fund_archives USING (inner_code) WHERE fund_type IS NOT NULL
"""

BENCHMARKS = f"""
SELECT fund_type, month_start, count(*) AS n_codes, median(ret) AS median_ret FROM ({RETURNS_WITH_FUND_TYPE}) GROUP BY ALL
"""

TYPE_INDEX = f"""
SELECT *, 1000 * product(1 + median_ret) OVER (PARTITION BY fund_type ORDER BY month_start) AS index_level
FROM ({BENCHMARKS})
"""

PEER_BETA = f"""
SELECT inner_code, count(*)::INT AS n_months,
       CASE WHEN stddev_samp(median_ret) >= 1e-9 THEN regr_slope(ret, median_ret) END AS beta,
       CASE WHEN stddev_samp(median_ret) >= 1e-9 THEN regr_intercept(ret, median_ret) END AS alpha,
       stddev_samp(ret - median_ret) AS tracking_error
FROM ({RETURNS_WITH_FUND_TYPE}) JOIN ({BENCHMARKS}) USING (fund_type, month_start) GROUP BY inner_code HAVING count(*) >= 12
"""

PEER_RANKS = f"""
WITH typed AS (
    SELECT fund_code, code, fund_type, date_trunc('month', period_end)::DATE AS end_month, ret
    FROM ({PERIOD_RETURN}) LEFT JOIN fund_archives ON inner_code = code WHERE ret IS NOT NULL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY fund_type, end_month ORDER BY round(ret, 10) DESC) AS peer_rank,
           count(*) OVER (PARTITION BY fund_type, end_month) AS n_peers
    FROM typed)
SELECT *, (1 + 4 * (peer_rank - 1) // n_peers)::INT AS quartile FROM ranked
"""

RETURN_SUMMARY = f"""
SELECT ['type_manager', 'type', 'manager', 'all'][grouping(fund_type, manager_id) + 1] AS group_level,
       fund_type, manager_id, count(*) AS n_codes, count(*) FILTER (ret > 1e-9) AS n_gains,
       avg(ret) AS mean_ret, median(ret) AS median_ret, min(ret) AS min_ret, max(ret) AS max_ret
FROM (SELECT DISTINCT code, ret FROM ({PERIOD_RETURN}) WHERE ret IS NOT NULL)
LEFT JOIN fund_archives ON inner_code = code GROUP BY CUBE (fund_type, manager_id) HAVING count(*) > 0
"""

MONTHLY_LEADERS = f"""
SELECT fund_type, month_start, (row_number() OVER w)::INT AS place, inner_code, ret FROM ({RETURNS_WITH_FUND_TYPE})
WINDOW w AS (PARTITION BY fund_type, month_start ORDER BY round(ret, 10) DESC, inner_code) QUALIFY place <= 10
"""

QUARTILE_TRANSITIONS = f"""
WITH q AS (
    SELECT *, (1 + 4 * (rank() OVER (PARTITION BY fund_type, month_start ORDER BY round(ret, 10) DESC) - 1)
               // count(*) OVER (PARTITION BY fund_type, month_start))::INT AS quartile
    FROM ({RETURNS_WITH_FUND_TYPE})),
moves AS (
    SELECT a.fund_type, a.quartile AS from_quartile, b.quartile AS to_quartile, count(*) AS n_moves
    FROM q a JOIN q b ON a.inner_code = b.inner_code AND b.month_start = a.month_start + INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY fund_type, from_quartile) AS move_share FROM moves
"""

MAX_DRAWDOWN = f"""
WITH a AS (
    SELECT *, max(adjusted) OVER (PARTITION BY inner_code ORDER BY end_date) AS high FROM ({POSITIVE_VALUES})),
troughs AS (
    SELECT inner_code, high, 1 - adjusted / high AS max_drawdown,
           CASE WHEN adjusted < high THEN end_date END AS trough_date
    FROM a QUALIFY row_number() OVER (PARTITION BY inner_code ORDER BY 1 - adjusted / high DESC, end_date) = 1)
SELECT inner_code, max_drawdown, min(end_date) FILTER (adjusted = t.high AND end_date <= trough_date) AS peak_date,
       trough_date, min(end_date) FILTER (adjusted >= t.high AND end_date > trough_date) AS recovery_date
FROM troughs t JOIN a USING (inner_code) GROUP BY ALL
"""

ROLLING_VOLATILITY = f"""
SELECT inner_code, month_start, (count(*) OVER w)::INT AS n_returns, avg(ret) OVER w AS mean_ret,
       CASE WHEN count(*) OVER w >= 6 THEN stddev_samp(ret) OVER w * sqrt(12) END AS volatility
FROM ({MONTHLY_RETURNS})
WINDOW w AS (PARTITION BY inner_code ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
"""

RISK_ADJUSTED_RATINGS = f"""
WITH excesses AS (
    SELECT inner_code, r.fund_type, ret - coalesce(median_ret, 0) AS excess
    FROM ({RETURNS_WITH_FUND_TYPE}) r LEFT JOIN ({BENCHMARKS}) b ON b.fund_type = '1109' AND b.month_start = r.month_start),
risks AS (
    SELECT inner_code, fund_type, count(*)::INT AS n_months, avg(excess) AS mean, stddev_samp(excess) AS deviation,
           sqrt(avg(least(excess, 0) ** 2)) AS shortfall
    FROM excesses GROUP BY ALL HAVING count(*) >= 12 AND deviation >= 1e-9),
ratios AS (
    SELECT inner_code, fund_type, n_months, mean / deviation * sqrt(12) AS sharpe,
           CASE WHEN shortfall >= 1e-9 THEN mean / shortfall * sqrt(12) END AS sortino
    FROM risks),
ranked AS (
    SELECT *, 1000 * (rank() OVER (PARTITION BY fund_type ORDER BY round(sharpe, 10) DESC) - 1)
              // count(*) OVER (PARTITION BY fund_type) AS better
    FROM ratios)
SELECT * EXCLUDE (better),
       CASE WHEN better < 100 THEN 5 WHEN better < 325 THEN 4 WHEN better < 675 THEN 3 WHEN better < 900 THEN 2
            ELSE 1 END AS stars
FROM ranked
"""

HOLDING_OUTCOMES = f"""
WITH closes AS ({DAILY_RETURNS}),
sales AS (SELECT *, unnest([30, 91, 365, 730]) AS holding_days FROM closes),
holdings AS (
    SELECT s.inner_code, holding_days, s.value_day - b.value_day > holding_days + 10 AS stale,
           CASE WHEN NOT stale THEN s.adj_close / b.adj_close - 1 END AS ret
    FROM sales s ASOF JOIN closes b ON s.inner_code = b.inner_code AND s.value_day - holding_days >= b.value_day)
SELECT inner_code, holding_days, count(ret) AS n_holdings, count(*) FILTER (stale) AS n_stale,
       avg((ret > 1e-9)::INT) AS gain_share, avg(ret) AS mean_ret, min(ret) AS worst_ret, max(ret) AS best_ret
FROM holdings GROUP BY ALL
"""
