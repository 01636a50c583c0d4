WITH renamed AS (
    SELECT * REPLACE (
        CASE country
            WHEN 'The Democratic Republic of the Congo' THEN 'Republic of Congo'
            WHEN 'Saint Vincent and Grenadines' THEN 'S Vinc e Grenadi'
            ELSE country
        END AS country
    )
    FROM loans
)
SELECT column_name, value_text,
    count(*) FILTER (repayment_interval = 'monthly') AS monthly,
    count(*) FILTER (repayment_interval = 'irregular') AS irregular,
    count(*) FILTER (repayment_interval = 'at_maturity') AS at_maturity,
    count(*) FILTER (repayment_interval = 'weekly') AS weekly,
    count(*) FILTER (repayment_interval NOT IN ('monthly', 'irregular', 'at_maturity', 'weekly')) AS other_interval
FROM renamed UNPIVOT (value_text FOR column_name IN (sector, country))
WHERE repayment_interval IS NOT NULL
GROUP BY ALL
