SELECT is_test, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT is_test, COLUMNS(* EXCLUDE (is_test, click_time, attributed_time))::DOUBLE FROM ad_clicks)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (click_id, ip, app, device, os, channel, is_attributed))
GROUP BY ALL
