"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

GLOBAL_MEAN = """
SELECT coalesce(sum(v), 0)::BIGINT AS total, count(*) AS n, coalesce(sum(v)::DOUBLE / count(*), 'NaN'::DOUBLE) AS mean
FROM keyed_pairs
"""

SUM_OF_SLICE_MAXIMA = """
WITH placed AS (SELECT *, row_number() OVER (ORDER BY pair_id) - 1 AS place, count(*) OVER () AS n FROM keyed_pairs),
maxima AS (
    SELECT k, i, greatest(4, max(v)) AS result
    FROM placed JOIN range(100) r(i) ON place >= i * n // 100 AND place < (i + 1) * n // 100 GROUP BY ALL)
SELECT k, sum(result)::BIGINT AS total, count(*)::INT AS n_slices FROM maxima GROUP BY ALL
"""

MEAN_MONTHLY_HIGH = """
WITH highs AS (
    SELECT inner_code, date_trunc('month', end_date), greatest(0, max(unit_nv)) AS high
    FROM net_value WHERE unit_nv IS NOT NULL GROUP BY ALL)
SELECT inner_code, count(*) AS n_slices, sum(high)::DECIMAL(28, 6) AS total, sum(high)::DOUBLE / count(*) AS mean_high
FROM highs GROUP BY ALL
"""

FREQUENT_REQUEST_CODES = """
SELECT inner_code, count(*) AS approx_requests, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM return_request WHERE inner_code IS NOT NULL GROUP BY inner_code QUALIFY approx_requests * 1000 >= n_total
"""
