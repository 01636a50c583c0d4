WITH cells AS (
    SELECT *, CASE
        WHEN column_name IN ('vendor_id', 'passenger_count', 'trip_duration') THEN 'integer'
        WHEN column_name LIKE '%itude' THEN 'float'
        ELSE 'text'
    END AS kind
    FROM (SELECT is_test, COLUMNS(* EXCLUDE (is_test))::VARCHAR FROM taxi_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_test))))
    WHERE NOT (is_test AND column_name IN ('dropoff_datetime', 'trip_duration'))
)
SELECT is_test, column_name, kind, count(*) AS n_rows, count(cell) AS n_filled,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT *, (CASE WHEN kind <> 'text' THEN cell END)::DOUBLE AS x FROM cells)
GROUP BY ALL
