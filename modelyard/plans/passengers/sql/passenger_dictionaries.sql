WITH train AS (
    SELECT cabin, nullif(regexp_extract(full_name, '(?s)^(.*), (.*\.)', 2), '') AS title
    FROM passengers WHERE NOT is_test
),
counts AS (
    SELECT 'cabin' AS dictionary, cabin AS value_text, count(*) AS n FROM train GROUP BY ALL
    UNION ALL
    SELECT 'title', title, count(*) FROM train WHERE title IS NOT NULL GROUP BY ALL
)
SELECT dictionary, row_number() OVER (PARTITION BY dictionary ORDER BY value_text NULLS FIRST) - 1 AS code,
    value_text, n
FROM counts
