SELECT strftime(loan_date, '%Y-%m') AS loan_month, repayment_interval, column_name, count(*) AS n, avg(x) AS mean,
    avg(x) - 1.96 * stddev_samp(x) / sqrt(count(*)) AS ci_low,
    avg(x) + 1.96 * stddev_samp(x) / sqrt(count(*)) AS ci_high
FROM loans UNPIVOT (x FOR column_name IN (loan_amount, term_in_months))
WHERE repayment_interval IS NOT NULL
GROUP BY ALL
