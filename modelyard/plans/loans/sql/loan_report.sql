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
entries AS (
    SELECT column_name, value_text, NULL::DOUBLE AS value_number
    FROM renamed UNPIVOT (value_text FOR column_name IN (activity, country, currency, sector, repayment_interval))
    UNION ALL
    SELECT column_name, NULL, amount FROM loans UNPIVOT (amount FOR column_name IN (lender_count, term_in_months))
    UNION ALL
    SELECT 'world_region', world_region, NULL FROM loan_regions WHERE world_region IS NOT NULL
),
counts AS (SELECT column_name, value_text, value_number, count(*) AS n FROM entries GROUP BY ALL)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value_number, value_text))::INT AS place,
    value_text, value_number, n
FROM counts
QUALIFY place <= CASE
    WHEN column_name IN ('lender_count', 'term_in_months') THEN 40
    WHEN column_name IN ('country', 'currency') THEN 35
    WHEN column_name = 'activity' THEN 30
    ELSE place
END
