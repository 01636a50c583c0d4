WITH points AS (
    SELECT 'loan_amount_log' AS series, repayment_interval, ln(loan_amount) AS v FROM loans WHERE loan_amount > 0
    UNION ALL SELECT 'lender_count_log', repayment_interval, ln(lender_count + 1) FROM loans WHERE lender_count > -1
),
shapes AS (
    SELECT series, repayment_interval, min(v) AS low, max(v) AS high, stddev_samp(v) / pow(count(*), 0.2) AS b
    FROM points GROUP BY ALL HAVING min(v) < max(v)
),
grids AS (
    SELECT *, low - 3 * b + point_no * (high - low + 6 * b) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM shapes)
),
curves AS (
    SELECT series, repayment_interval, point_no, x, avg(exp(-pow((x - v) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS height
    FROM grids JOIN points USING (series, repayment_interval) GROUP BY ALL
)
SELECT series, repayment_interval, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM curves
