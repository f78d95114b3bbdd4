WITH own AS (
    SELECT * FROM green_trips
    WHERE filename = 'green_tripdata_' || strftime(lpep_pickup_datetime, '%Y-%m') || '.parquet'
), longest AS (
    SELECT filename, lpep_pickup_datetime::DATE AS longest_trip_day
    FROM own WHERE trip_distance < 100
    QUALIFY row_number() OVER (PARTITION BY filename
                               ORDER BY trip_distance DESC, lpep_pickup_datetime) = 1
), best AS (
    SELECT filename, zone AS top_pickup_zone,
           sum(total_amount::DECIMAL(18, 2))::DOUBLE AS top_zone_revenue
    FROM own JOIN zones ON pulocationid = locationid
    WHERE zone IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY top_zone_revenue DESC, zone) = 1
)
SELECT filename, total_rows,
       (SELECT count(*) FROM own WHERE own.filename = files.filename AND trip_distance <= 1)
           AS short_trips,
       longest_trip_day, top_pickup_zone, top_zone_revenue
FROM (SELECT filename, count(*) AS total_rows FROM green_trips GROUP BY 1) AS files
LEFT JOIN longest USING (filename)
LEFT JOIN best USING (filename)
