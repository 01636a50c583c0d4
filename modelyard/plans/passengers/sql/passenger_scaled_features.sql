WITH filled AS (
    SELECT * REPLACE (
        coalesce(age, median(age) OVER (PARTITION BY is_test)) AS age,
        coalesce(fare, median(fare) OVER (PARTITION BY is_test)) AS fare,
        coalesce(embarked, 'Q') AS embarked
    )
    FROM passengers
),
numbers AS (
    SELECT passenger_id, is_test, unnest(range(7)) AS place,
        unnest([age, fare, sibsp, parch, sibsp + parch, floor(age / 10), floor(fare / 5)]) AS x
    FROM filled
),
scales AS (
    SELECT place, avg(x) AS mean, nullif(stddev_pop(x), 0) AS deviation
    FROM numbers WHERE NOT is_test GROUP BY ALL
),
scaled AS (
    SELECT passenger_id, list(coalesce((x - mean) / deviation, 0) ORDER BY place) AS amounts
    FROM numbers LEFT JOIN scales USING (place)
    GROUP BY ALL
)
SELECT passenger_id, amounts || [
    sex = 'male', cabin IS NOT NULL, embarked = 'S', embarked = 'C', embarked = 'Q', pclass = 1, pclass = 2, pclass = 3
]::DOUBLE[] AS features
FROM filled JOIN scaled USING (passenger_id)
