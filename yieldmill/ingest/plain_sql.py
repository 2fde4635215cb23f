"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

from yieldmill.history.plain_sql import UNIT_VALUES
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.sources.tables import RETURN_INPUTS

LATEST_DATES = (
    "SELECT inner_code, max(end_date) AS end_date FROM net_value GROUP BY ALL"
)

REQUESTS_BY_START_YEAR = """
SELECT CASE WHEN start_date IS NULL THEN 4 ELSE least(greatest(year(start_date) - 2021, 0), 3) END::INT
           AS slice_index, *
FROM return_request
"""

VALUES_BY_PROVIDER = """
SELECT row_id, (dense_rank() OVER (ORDER BY provider) - 1)::INT AS slice_index, provider, inner_code, end_date, unit_nv
FROM net_value WHERE provider IS NOT NULL
"""

FACTORS_BY_CODE_RANGE = """
WITH bounds AS (
    SELECT min(inner_code)::HUGEINT AS low, max(inner_code)::HUGEINT - min(inner_code) + 1 AS width
    FROM adjusting_factor),
slices AS (
    SELECT i::INT AS slice_index, (low + i * width // 16)::BIGINT AS range_low,
           (low + (i + 1) * width // 16 - 1)::BIGINT AS range_high
    FROM (SELECT *, unnest(range(16)) AS i FROM bounds))
SELECT slices.*, inner_code, growth_rate_factor, ex_divi_date
FROM slices JOIN adjusting_factor ON inner_code BETWEEN range_low AND range_high
"""

VALUE_RECORDS = """
SELECT row_id, inner_code, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS end_millis, unit_nv::DOUBLE AS unit_value
FROM (SELECT *, epoch_us(end_date) AS micros FROM net_value) WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL
"""

ARCHIVE_CELLS = """
SELECT inner_code, [inner_code::VARCHAR, fund_type, strftime(establishment_date, '%Y-%m-%d %H:%M:%S.%f'),
                    manager_id::VARCHAR, objective] AS cells
FROM fund_archives
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL) AS n_null, count(DISTINCT {column}) AS n_distinct FROM {table}"""
    for table in RETURN_INPUTS
    for column in SCHEMAS[table].names
)

CLASSIFIED_VALUES = """
WITH kept AS (
    SELECT * FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inner_code, end_date ORDER BY unit_nv DESC, row_id) = 1)
SELECT v.row_id, v.inner_code, v.end_date, v.unit_nv,
       CASE WHEN v.end_date IS NULL THEN 'no_date' WHEN v.unit_nv IS NULL THEN 'no_value'
            WHEN v.row_id = k.row_id THEN 'loaded' WHEN v.unit_nv = k.unit_nv THEN 'repeated'
            ELSE 'overruled' END AS status,
       CASE WHEN v.unit_nv IS NOT NULL THEN k.row_id END AS kept_row_id
FROM net_value v LEFT JOIN kept k ON v.inner_code = k.inner_code AND v.end_date = k.end_date
"""

LATEST_CHANGES = """
SELECT inner_code, end_date, change_kind = 'D' AS deleted, CASE WHEN change_kind <> 'D' THEN unit_nv END AS unit_nv,
       change_id, changed_at
FROM net_value_change c
WHERE end_date IS NOT NULL AND (change_kind = 'D' OR change_kind IN ('I', 'U') AND c.unit_nv IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY inner_code, end_date ORDER BY changed_at DESC, change_id DESC) = 1
"""

MERGED_VALUES = f"""
SELECT inner_code, end_date, coalesce(c.unit_nv, v.unit_nv) AS unit_nv, change_id
FROM ({UNIT_VALUES}) v FULL JOIN ({LATEST_CHANGES}) c USING (inner_code, end_date) WHERE deleted IS NOT TRUE
"""

CHANGE_MATCHES = """
SELECT change_id, c.inner_code, c.end_date, count(row_id) AS n_matches, max(row_id) AS last_row_id,
       bool_or(row_id IS NOT NULL AND v.unit_nv IS NOT DISTINCT FROM c.unit_nv) AS value_stored
FROM (SELECT DISTINCT * FROM net_value_change) c
LEFT JOIN net_value v ON c.inner_code = v.inner_code AND c.end_date IS NOT DISTINCT FROM v.end_date
GROUP BY ALL
"""

BALANCED_SPLIT_POINTS = """
WITH codes AS (
    SELECT inner_code, sum(count(*)) OVER (ORDER BY inner_code) AS n_through, sum(count(*)) OVER () AS n
    FROM net_value GROUP BY inner_code),
cuts AS (
    SELECT cut_no, min(inner_code) AS upper_code, min(n_through) AS n_through
    FROM range(1, 32) r(cut_no) JOIN codes ON n_through * 32 >= cut_no * n GROUP BY ALL)
SELECT cut_no::INT AS cut_no, upper_code,
       (n_through - lag(n_through, 1, 0) OVER (ORDER BY cut_no))::BIGINT AS slice_rows
FROM cuts
"""

MONTHLY_ACTIVITY_LINES = """
WITH activity AS (
    SELECT date_trunc('month', update_time)::DATE AS month_start, inner_code, count(*) AS n_rows,
           max(end_date) AS last_date, min(unit_nv) AS low_value, max(unit_nv) AS high_value
    FROM net_value GROUP BY ALL)
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY n_rows DESC, inner_code) AS line_no,
       * EXCLUDE (month_start)
FROM activity
"""

VALUES_IN_CHANGED_SPANS = """
SELECT s.*, row_id, end_date, unit_nv
FROM (SELECT inner_code, min(end_date) AS from_date, max(end_date) AS to_date FROM net_value_change GROUP BY ALL) s
LEFT JOIN net_value v ON v.inner_code = s.inner_code AND end_date BETWEEN from_date AND to_date
"""
