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
counts AS (
    SELECT country, sector, count(*) AS n FROM renamed WHERE country IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT country, unnest((SELECT list(DISTINCT sector) FROM counts)) AS sector
    FROM (SELECT DISTINCT country FROM counts)
)
SELECT country, sector, coalesce(n, 0) AS n FROM cells LEFT JOIN counts USING (country, sector)
