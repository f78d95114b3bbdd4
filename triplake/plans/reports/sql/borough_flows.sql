SELECT feed, p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(trip_distance) FILTER (trip_distance < 100) AS avg_distance
FROM (${unified_trips}) AS t
LEFT JOIN zones AS p ON t.pulocationid = p.locationid
LEFT JOIN zones AS d ON t.dolocationid = d.locationid
GROUP BY 1, 2, 3
