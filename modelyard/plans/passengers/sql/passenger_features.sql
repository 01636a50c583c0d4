WITH prepared AS (
    SELECT *, nullif(regexp_extract(full_name, '(?s)^(.*), (.*\.)', 2), '') AS title,
        coalesce(fare, median(fare) OVER (PARTITION BY is_test)) AS filled_fare
    FROM passengers
),
cabins AS (
    SELECT cabin, row_number() OVER (ORDER BY cabin NULLS FIRST) - 1 AS code
    FROM (SELECT DISTINCT cabin FROM prepared WHERE NOT is_test)
),
titles AS (
    SELECT title, row_number() OVER (ORDER BY title) - 1 AS code
    FROM (SELECT DISTINCT title FROM prepared WHERE NOT is_test AND title IS NOT NULL)
)
SELECT passenger_id, pclass,
    CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS sex_code,
    sibsp, parch, filled_fare AS fare,
    (prepared.cabin IS NOT NULL)::INT AS has_cabin,
    CASE coalesce(embarked, 'Q') WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS port_code,
    coalesce(cabins.code, -1) AS cabin_code,
    sibsp + parch AS family,
    coalesce(titles.code, -1) AS title_code,
    length(regexp_extract(full_name, '(?s)^(.*), (.*\.)', 1))::INT AS name_len,
    filled_fare - avg(filled_fare) OVER (PARTITION BY is_test) AS fare_bias,
    floor(filled_fare / 5)::BIGINT AS fare_level
FROM prepared
LEFT JOIN cabins ON prepared.cabin IS NOT DISTINCT FROM cabins.cabin
LEFT JOIN titles ON prepared.title = titles.title
