SELECT tpep_dropoff_datetime::DATE AS day, dolocationid, count(*) AS count,
       max(total_amount) AS total_amount, max(passenger_count) AS passenger_count
FROM yellow_trips
GROUP BY 1, 2
ORDER BY day NULLS LAST, dolocationid NULLS LAST
