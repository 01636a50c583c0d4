WITH filled AS (
    SELECT passenger_id, is_test, coalesce(age, trunc(median(age) OVER (PARTITION BY is_test))) AS age_filled
    FROM passengers
)
SELECT passenger_id, age_filled, floor(age_filled / 10)::BIGINT AS age_level,
    age_filled - avg(age_filled) OVER (PARTITION BY is_test) AS age_bias
FROM filled
