WITH names AS (SELECT unnest(['funded_amount', 'loan_amount', 'term_in_months', 'lender_count']) AS column_name),
cells AS (SELECT * FROM loans UNPIVOT (x FOR column_name IN (funded_amount, loan_amount, term_in_months, lender_count)))
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
