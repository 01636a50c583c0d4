WITH points AS (
    SELECT column_name, is_attributed, code::DOUBLE AS x
    FROM ad_clicks UNPIVOT (code FOR column_name IN (app, device, os, channel))
    WHERE NOT is_test AND is_attributed IN (0, 1)
),
shapes AS (
    SELECT column_name, is_attributed, count(*) AS n, min(x) AS low, max(x) AS high,
        2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(count(*), 1 / 3) AS w
    FROM points WHERE x IS NOT NULL GROUP BY ALL HAVING min(x) < max(x)
),
layouts AS (
    SELECT *, least(50, CASE WHEN w = 0 THEN floor(sqrt(n)) ELSE ceil((high - low) / w) END)::INT AS k FROM shapes
),
hits AS (
    SELECT column_name, is_attributed, least(k - 1, floor(k * (x - low) / (high - low)))::INT AS bin_no,
        count(*) AS hits
    FROM points JOIN layouts USING (column_name, is_attributed) WHERE x IS NOT NULL GROUP BY ALL
),
bins AS (SELECT *, unnest(range(k))::INT AS bin_no, (high - low) / k AS width FROM layouts)
SELECT column_name, is_attributed, bin_no, low + bin_no * width AS bin_start, low + (bin_no + 1) * width AS bin_end,
    coalesce(hits, 0) AS bin_count, coalesce(hits, 0) / (n * width) AS density
FROM bins LEFT JOIN hits USING (column_name, is_attributed, bin_no)
