SELECT is_test, column_name, count(DISTINCT x) AS n_distinct, bool_or(x IS NULL) AS has_null
FROM (SELECT is_test, COLUMNS(* EXCLUDE (is_test))::VARCHAR FROM ad_clicks)
UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (click_id, ip, app, device, os, channel, click_time, attributed_time, is_attributed)
)
GROUP BY ALL
