WITH texts AS (
    SELECT survived AS outcome, survived::VARCHAR AS survived, pclass::VARCHAR AS pclass, embarked,
        (floor(age / 10)::BIGINT * 10)::VARCHAR AS age_band
    FROM passengers
    WHERE NOT is_test
)
SELECT section, value_text, count(*) AS n,
    nullif(count(*) FILTER (outcome = 1), 0) AS n_survived,
    nullif(count(*) FILTER (outcome = 0), 0) AS n_died
FROM texts UNPIVOT (value_text FOR section IN (survived, pclass, embarked, age_band))
GROUP BY ALL
