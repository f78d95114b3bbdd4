SELECT min(lpep_pickup_datetime) AS min_pickup, max(lpep_pickup_datetime) AS max_pickup,
       count(*) AS total_rows,
       count(*) - count(trip_distance) AS null_trip_distance,
       count(*) FILTER (trip_distance <= 1) AS short_trips_raw
FROM green_trips
