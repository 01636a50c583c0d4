WITH labels AS (
    SELECT column_name, strftime(moment, '%Y-%m') AS month, strftime(moment, '%Y') AS year
    FROM (SELECT loan_date::TIMESTAMP AS loan_date, posted_time, funded_time FROM loans)
    UNPIVOT (moment FOR column_name IN (loan_date, posted_time, funded_time))
)
SELECT column_name, unit, period_label, count(*) AS n
FROM labels UNPIVOT (period_label FOR unit IN ("month", "year"))
GROUP BY ALL
