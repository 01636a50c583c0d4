SELECT click_id, is_test, ip,
    CASE WHEN count(app) FILTER (NOT is_test) OVER (PARTITION BY app) >= 2 THEN app ELSE -1 END AS app,
    CASE WHEN count(device) FILTER (NOT is_test) OVER (PARTITION BY device) >= 2 THEN device ELSE -1 END AS device,
    CASE WHEN count(os) FILTER (NOT is_test) OVER (PARTITION BY os) >= 2 THEN os ELSE -1 END AS os,
    CASE WHEN count(channel) FILTER (NOT is_test) OVER (PARTITION BY channel) >= 2 THEN channel ELSE -1 END AS channel,
    hour(click_time)::INT AS hod,
    count(channel) OVER (PARTITION BY is_test, ip) AS channels_on_ip,
    is_attributed
FROM ad_clicks
