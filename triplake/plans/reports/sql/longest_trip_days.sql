SELECT lpep_pickup_datetime::DATE AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips
WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND trip_distance < 100
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
