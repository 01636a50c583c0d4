WITH points AS (
    SELECT 'loan_amount_log' AS series, sector, ln(loan_amount) AS x FROM loans WHERE loan_amount > 0
    UNION ALL SELECT 'funded_amount_log', sector, ln(funded_amount) FROM loans WHERE funded_amount > 0
    UNION ALL SELECT 'term_in_months', sector, term_in_months FROM loans WHERE term_in_months IS NOT NULL
),
boxes AS (
    SELECT series, sector, count(*) AS n,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM points GROUP BY ALL
),
judged AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM points JOIN boxes USING (series, sector)
)
SELECT series, sector, n, q1, median, q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
