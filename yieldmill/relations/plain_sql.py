"""What this package computes, stated in plain SQL (DuckDB dialect). The tests compare the two."""

SUBSTITUTION_CHAINS = """
WITH RECURSIVE links AS (
    SELECT inner_code, min(related_inner_code) AS next_code
    FROM code_relationship JOIN fund_archives USING (inner_code)
    WHERE establishment_date IS NULL AND related_inner_code IS NOT NULL GROUP BY ALL),
walk(origin, code, visited) AS (
    SELECT inner_code, inner_code, [inner_code] FROM fund_archives WHERE establishment_date IS NULL
    UNION ALL
    SELECT origin, next_code, list_append(visited, next_code)
    FROM walk JOIN links ON inner_code = code WHERE NOT list_contains(visited, next_code)),
ends AS (SELECT * FROM walk WHERE code NOT IN (SELECT inner_code FROM links))
SELECT s.inner_code, code AS final_code, (len(visited) - 1)::INT AS hops,
       CASE WHEN code IS NULL THEN 'loop' WHEN e.inner_code IS NULL THEN 'no_archive'
            WHEN e.establishment_date IS NULL THEN 'dead_end' ELSE 'dated' END AS outcome
FROM fund_archives s LEFT JOIN ends ON origin = s.inner_code LEFT JOIN fund_archives e ON e.inner_code = code
WHERE s.establishment_date IS NULL
"""

CODE_FAMILIES = """
WITH RECURSIVE edges(a, b) AS (
    SELECT inner_code, related_inner_code FROM code_relationship
    UNION SELECT related_inner_code, inner_code FROM code_relationship
    UNION SELECT x.related_code, y.related_code FROM secu_map x JOIN secu_map y USING (inner_code)
    UNION SELECT inner_code, inner_code FROM fund_archives),
reached(code, origin) AS (
    SELECT a, a FROM edges WHERE a IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN edges ON a = code WHERE b > origin),
members AS (SELECT code, min(origin) AS family_code FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY family_code) AS family_size FROM members
"""
