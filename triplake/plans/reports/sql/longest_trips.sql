SELECT lpep_pickup_datetime::DATE AS pickup_day, trip_distance
FROM green_trips
WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime
LIMIT 10
