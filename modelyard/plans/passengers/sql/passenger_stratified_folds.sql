SELECT passenger_id, survived, (ntile(5) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS fold
FROM passengers
WHERE NOT is_test AND survived IS NOT NULL
