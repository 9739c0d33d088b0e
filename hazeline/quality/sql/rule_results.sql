-- Evaluates a relation called rules on one called cells, which has a row per checked table row and column.
WITH repeats AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name, test_name,
    coalesce(sum(n), 0)::BIGINT AS rows_checked,
    CASE test_name
        WHEN 'not_null' THEN coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
        ELSE count(value) FILTER (n > 1)
    END AS failures,
    failures = 0 AS passed
FROM rules LEFT JOIN repeats USING (table_name, column_name)
GROUP BY table_name, column_name, test_name
