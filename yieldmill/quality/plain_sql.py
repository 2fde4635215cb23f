"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

from yieldmill.history.plain_sql import UNIT_VALUES
from yieldmill.ingest.plain_sql import CLASSIFIED_VALUES
from yieldmill.quality.audit import DATED_TABLES, LINK_TABLES
from yieldmill.returns.plain_sql import CODE_SUBSTITUTION, PERIOD_RETURN

_UNKNOWN_CODE_PREDICATE = "NOT IN (SELECT inner_code FROM fund_archives)"

_CHECKS = [
    *(
        (table, name, failed)
        for table, (date, number) in DATED_TABLES.items()
        for name, failed in {
            "null_date": f"count(*) FILTER ({date} IS NULL)",
            "null_number": f"count(*) FILTER ({number} IS NULL)",
            "not_positive": f"count(*) FILTER ({number} <= 0)",
            "unknown_code": f"count(*) FILTER (inner_code {_UNKNOWN_CODE_PREDICATE})",
            "surplus_row": f"count({date}) - count(DISTINCT (inner_code, {date})) FILTER ({date} IS NOT NULL)",
        }.items()
    ),
    *(
        (table, name, failed)
        for table, target in LINK_TABLES.items()
        for name, failed in {
            "null_target": f"count(*) FILTER ({target} IS NULL)",
            "unknown_target": f"count({target}) FILTER ({target} {_UNKNOWN_CODE_PREDICATE})",
        }.items()
    ),
]

SOURCE_AUDIT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS n_rows, {failed} AS n_failed FROM {table}"
    for table, name, failed in _CHECKS
)

UNREPORTED_FUNDS = f"""
WITH mapped AS (
    SELECT m.inner_code AS fund, a.inner_code AS archived, fund_type
    FROM secu_map m LEFT JOIN fund_archives a ON a.inner_code = related_code WHERE related_code IS NOT NULL),
supplied AS (SELECT fund_code AS fund, code FROM ({CODE_SUBSTITUTION}))
SELECT DISTINCT inner_code AS fund_code,
       CASE WHEN inner_code NOT IN (SELECT fund FROM mapped) THEN 'no_mapping'
            WHEN inner_code NOT IN (SELECT fund FROM mapped WHERE archived IS NOT NULL) THEN 'no_archive'
            WHEN inner_code NOT IN (SELECT fund FROM mapped WHERE fund_type <> '1109') THEN 'fund_type'
            WHEN inner_code NOT IN (SELECT fund FROM supplied) THEN 'attach_type'
            WHEN inner_code NOT IN (SELECT fund FROM supplied SEMI JOIN ({UNIT_VALUES}) v ON v.inner_code = code)
                THEN 'no_value'
            ELSE 'no_par' END AS reason
FROM fund_basic_info WHERE inner_code NOT IN (SELECT fund_code FROM ({PERIOD_RETURN}))
"""

VALUATION_GAPS = f"""
WITH pairs AS (
    SELECT *, lead(from_day) OVER (PARTITION BY inner_code ORDER BY from_day) AS to_day
    FROM (SELECT DISTINCT inner_code, end_date::DATE AS from_day FROM ({UNIT_VALUES})))
SELECT inner_code, from_day, to_day, min(calendar_date) AS first_missed, count(*)::INT AS missed_days
FROM pairs JOIN trading_calendar ON is_open AND calendar_date > from_day AND calendar_date < to_day
GROUP BY ALL HAVING count(*) >= 5
"""

UNEXPLAINED_JUMPS = f"""
WITH steps AS (
    SELECT *, lag(end_date) OVER w AS prev_date, lag(unit_nv) OVER w AS prev_nv
    FROM ({UNIT_VALUES}) WINDOW w AS (PARTITION BY inner_code ORDER BY end_date))
SELECT *, unit_nv::DOUBLE / prev_nv::DOUBLE - 1 AS move FROM steps s
WHERE prev_nv > 0 AND 5 * abs(unit_nv::DECIMAL(30, 6) - prev_nv) > prev_nv AND NOT EXISTS (
    SELECT 1 FROM adjusting_factor f WHERE f.inner_code = s.inner_code AND growth_rate_factor IS NOT NULL
      AND ex_divi_date > prev_date AND ex_divi_date <= end_date)
"""

REPORTING_CADENCE = f"""
WITH days AS (
    SELECT DISTINCT inner_code, end_date::DATE AS value_day FROM ({UNIT_VALUES}) WHERE end_date < DATE '2024-06-01'),
counted AS (
    SELECT *, (SELECT count(*) FROM trading_calendar
               WHERE is_open AND calendar_date > value_day AND calendar_date <= DATE '2024-05-31') AS n_after
    FROM days),
codes AS (
    SELECT inner_code, median(gap) AS usual_gap, max(value_day) AS last_day, min(n_after)::INT AS silent_days
    FROM (SELECT *, lag(n_after) OVER (PARTITION BY inner_code ORDER BY value_day) - n_after AS gap FROM counted)
    GROUP BY ALL)
SELECT inner_code,
       CASE WHEN usual_gap <= 2 THEN 'daily' WHEN usual_gap <= 7 THEN 'weekly' WHEN usual_gap <= 25 THEN 'monthly'
            WHEN usual_gap > 25 THEN 'rare' END AS cadence,
       usual_gap, last_day, silent_days, silent_days > 3 * usual_gap AS overdue
FROM codes
"""

FROZEN_VALUES = f"""
WITH closes AS (
    SELECT inner_code, end_date::DATE AS value_day, arg_max(unit_nv, end_date) AS unit_nv
    FROM ({UNIT_VALUES}) GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY inner_code ORDER BY value_day DESC)
              - row_number() OVER (PARTITION BY inner_code, unit_nv ORDER BY value_day DESC) AS n_others_later
    FROM closes)
SELECT inner_code, min(value_day) AS from_day, max(value_day) AS to_day, count(*) AS n_days, unit_nv,
       n_others_later = 0 AS ongoing
FROM numbered GROUP BY inner_code, unit_nv, n_others_later HAVING count(*) >= 10
"""

PROVIDER_SCORECARD = f"""
SELECT provider, date_trunc('quarter', update_time)::DATE AS quarter_start, count(*) AS n_rows,
       count(*) FILTER (status IN ('no_date', 'no_value')) AS n_unusable,
       count(*) FILTER (status = 'repeated') AS n_repeated, count(*) FILTER (status = 'overruled') AS n_overruled,
       count(*) FILTER (update_time > v.end_date + INTERVAL 72 HOUR) AS n_late,
       (n_unusable + n_overruled) / n_rows AS fault_share
FROM net_value v JOIN ({CLASSIFIED_VALUES}) USING (row_id) GROUP BY 1, 2
"""

JUMP_DIAGNOSES = f"""
WITH jumps AS (
    SELECT *, CASE WHEN unit_nv > 0 THEN prev_nv::DOUBLE / unit_nv::DOUBLE END AS step,
           round(log10(step)) AS places, unit_nv::DOUBLE * pow(10, places) AS shifted,
           CASE WHEN lag(end_date) OVER w = prev_date THEN lag(prev_nv) OVER w END AS earlier_nv,
           CASE WHEN lead(prev_date) OVER w = end_date THEN lead(unit_nv) OVER w END AS next_nv
    FROM ({UNEXPLAINED_JUMPS}) WINDOW w AS (PARTITION BY inner_code ORDER BY end_date)),
newest AS (SELECT inner_code, max(end_date) AS newest_date FROM net_value WHERE unit_nv IS NOT NULL GROUP BY ALL)
SELECT inner_code, end_date, unit_nv, prev_nv,
       CASE WHEN abs(unit_nv - earlier_nv) * 5 <= earlier_nv THEN 'rebound'
            WHEN places <> 0 AND abs(shifted - prev_nv::DOUBLE) * 5 <= prev_nv::DOUBLE
                 AND (abs(next_nv - prev_nv) * 5 <= prev_nv OR end_date = newest_date) THEN 'slipped_decimal'
            WHEN unit_nv <= 0 OR abs(next_nv - prev_nv) * 5 <= prev_nv THEN 'outlier'
            ELSE 'level_shift' END AS diagnosis,
       CASE diagnosis WHEN 'slipped_decimal' THEN shifted WHEN 'outlier' THEN prev_nv::DOUBLE END AS suggested_nv,
       CASE diagnosis WHEN 'level_shift' THEN step END AS suggested_step
FROM jumps JOIN newest USING (inner_code)
"""
