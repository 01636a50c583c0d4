WITH dated AS (
    SELECT trip_id, is_test, CASE WHEN len(pieces) = 2 THEN pieces[1] END AS date_text
    FROM (SELECT *, string_split(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), ' ') AS pieces FROM taxi_trips)
),
codes AS (
    SELECT date_text, row_number() OVER (ORDER BY date_text) AS code
    FROM (SELECT DISTINCT date_text FROM dated WHERE NOT is_test AND date_text IS NOT NULL)
)
SELECT trip_id, date_text, coalesce(code, 0)::INT AS date_code FROM dated LEFT JOIN codes USING (date_text)
