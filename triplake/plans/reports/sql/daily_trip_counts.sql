SELECT tpep_dropoff_datetime::DATE AS day, count(*) AS trip_count
FROM yellow_trips
GROUP BY 1
ORDER BY day NULLS LAST
