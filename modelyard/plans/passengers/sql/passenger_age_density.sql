WITH points AS (SELECT pclass, age AS v FROM passengers WHERE NOT is_test AND age IS NOT NULL),
shapes AS (
    SELECT pclass, min(v) AS low, max(v) AS high, stddev_samp(v) / pow(count(*), 0.2) AS b
    FROM points GROUP BY ALL HAVING min(v) < max(v)
),
grids AS (
    SELECT *, low - 3 * b + point_no * (high - low + 6 * b) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM shapes)
),
curves AS (
    SELECT pclass, point_no, x, avg(exp(-pow((x - v) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS height
    FROM grids JOIN points USING (pclass) GROUP BY ALL
)
SELECT pclass, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM curves
