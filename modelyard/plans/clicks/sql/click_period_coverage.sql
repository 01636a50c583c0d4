WITH periods AS (
    SELECT is_test, 'day' AS unit, date_trunc('day', click_time)::TIMESTAMP AS period_start FROM ad_clicks
    UNION ALL
    SELECT is_test, 'hour', date_trunc('hour', click_time) FROM ad_clicks
)
SELECT unit, period_start,
    nullif(count(*) FILTER (NOT is_test), 0) AS n_train,
    nullif(count(*) FILTER (is_test), 0) AS n_test
FROM periods
GROUP BY ALL
