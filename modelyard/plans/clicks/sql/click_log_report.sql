WITH codes AS (
    SELECT * FROM ad_clicks UNPIVOT (code FOR column_name IN (app, device, os, channel)) WHERE NOT is_test
),
entries AS (
    SELECT 'all' AS scope, column_name, code::BIGINT AS sort_key, code::VARCHAR AS value_text FROM codes
    UNION ALL
    SELECT 'all', 'click_time', epoch_us(click_time), strftime(click_time, '%Y-%m-%d %H:%M:%S')
    FROM ad_clicks WHERE NOT is_test
    UNION ALL
    SELECT 'attributed', column_name, code, code::VARCHAR
    FROM codes WHERE is_attributed = 1 AND column_name <> 'channel'
),
counts AS (SELECT scope, column_name, sort_key, value_text, count(*) AS n FROM entries GROUP BY ALL)
SELECT scope, column_name,
    (row_number() OVER (PARTITION BY scope, column_name ORDER BY n DESC, sort_key))::INT AS place,
    value_text, n, n / sum(n) OVER (PARTITION BY scope, column_name) AS share
FROM counts
QUALIFY place <= 20
