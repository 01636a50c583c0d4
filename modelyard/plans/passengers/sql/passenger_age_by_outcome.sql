SELECT survived, floor(age)::BIGINT AS band_start, count(*) AS n
FROM passengers
WHERE NOT is_test AND survived IS NOT NULL AND age IS NOT NULL
GROUP BY ALL
