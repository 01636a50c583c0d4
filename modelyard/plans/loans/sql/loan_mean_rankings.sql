WITH renamed AS (
    SELECT * REPLACE (
        CASE country
            WHEN 'The Democratic Republic of the Congo' THEN 'Republic of Congo'
            WHEN 'Saint Vincent and Grenadines' THEN 'S Vinc e Grenadi'
            ELSE country
        END AS country
    )
    FROM loans
),
means AS (
    SELECT column_name, value_text, count(*) AS n, avg(loan_amount) AS mean_amount
    FROM renamed UNPIVOT (value_text FOR column_name IN (sector, activity, country))
    WHERE column_name <> 'country' OR loan_amount < 20000
    GROUP BY ALL
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY mean_amount DESC, value_text))::INT AS place,
    value_text, n, mean_amount
FROM means
QUALIFY place <= CASE column_name WHEN 'activity' THEN 30 WHEN 'country' THEN 35 ELSE place END
