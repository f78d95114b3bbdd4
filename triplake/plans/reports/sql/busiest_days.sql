SELECT tpep_dropoff_datetime::DATE AS day, count(*) AS count,
       max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM yellow_trips
GROUP BY 1
ORDER BY 2 DESC, day NULLS LAST
LIMIT 100
