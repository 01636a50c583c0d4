SELECT click_id, is_test, row_number() OVER (PARTITION BY is_test ORDER BY click_id) AS row_no,
    ip, app, device, os, channel, click_time, attributed_time, is_attributed
FROM ad_clicks
QUALIFY row_no <= 10000
