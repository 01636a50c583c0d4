SELECT column_name, code, count(*) AS n
FROM ad_clicks UNPIVOT (code FOR column_name IN (app, device, os, channel))
WHERE NOT is_test
GROUP BY ALL
HAVING count(*) >= 2
