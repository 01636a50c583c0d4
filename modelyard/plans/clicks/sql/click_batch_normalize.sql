WITH batches AS (
    SELECT *,
        CASE WHEN is_test THEN -1 ELSE (row_number() OVER (PARTITION BY is_test ORDER BY click_id) - 1) // 128 END
            AS batch_no
    FROM ad_clicks
)
SELECT click_id, batch_no,
    0.1 * (ip - avg(ip) OVER batch) / sqrt(var_pop(ip) OVER batch + 0.0001) AS ip_norm,
    0.1 * (app - avg(app) OVER batch) / sqrt(var_pop(app) OVER batch + 0.0001) AS app_norm,
    0.1 * (device - avg(device) OVER batch) / sqrt(var_pop(device) OVER batch + 0.0001) AS device_norm,
    0.1 * (os - avg(os) OVER batch) / sqrt(var_pop(os) OVER batch + 0.0001) AS os_norm,
    0.1 * (channel - avg(channel) OVER batch) / sqrt(var_pop(channel) OVER batch + 0.0001) AS channel_norm
FROM batches
WINDOW batch AS (PARTITION BY batch_no)
