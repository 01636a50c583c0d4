WITH timed AS (
    SELECT *, try_strptime(
        regexp_extract(pickup_datetime, '^\s*(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\s*$', 1), '%Y-%m-%d %H:%M:%S'
    ) AS pickup
    FROM taxi_trips
)
SELECT trip_id, vendor_id / 2 AS vendor, passenger_count / 9 AS passengers,
    pickup_longitude / 180 AS pickup_lon, pickup_latitude / 90 AS pickup_lat,
    dropoff_longitude / 180 AS dropoff_lon, dropoff_latitude / 90 AS dropoff_lat,
    CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS flag,
    (isodow(pickup) - 1) / 7 AS date_week, hour(pickup) / 24 AS date_hour, minute(pickup) / 59 AS date_min,
    6371 * 2 * asin(abs(sin((pickup_latitude - dropoff_latitude) / 2)))
        + 6371 * 2 * asin(abs(sin((pickup_longitude - dropoff_longitude) / 2))) AS distance
FROM timed
