WITH counts AS (
    SELECT column_name, code, count(*) AS n_all, count(*) FILTER (is_attributed = 1) AS n_attributed
    FROM ad_clicks UNPIVOT (code FOR column_name IN (app, device, os))
    WHERE NOT is_test
    GROUP BY ALL
)
SELECT *,
    n_all / sum(n_all) OVER (PARTITION BY column_name) AS share_all,
    n_attributed / nullif(sum(n_attributed) OVER (PARTITION BY column_name), 0) AS share_attributed
FROM counts
