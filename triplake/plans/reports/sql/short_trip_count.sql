SELECT count(*) AS short_trips
FROM green_trips
WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND trip_distance <= 1
