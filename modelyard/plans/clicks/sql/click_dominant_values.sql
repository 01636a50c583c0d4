WITH counts AS (
    SELECT column_name, code::BIGINT AS code, count(*) AS n
    FROM ad_clicks UNPIVOT (code FOR column_name IN (ip, app, device, os, channel))
    WHERE NOT is_test
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share FROM counts QUALIFY share > 0.05
