SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, day(tpep_pickup_datetime) AS day,
       coalesce(sum(passenger_count), 0)::BIGINT AS num_passengers
FROM yellow_trips
WHERE filename = 'yellow_tripdata_' || month || '.parquet'
GROUP BY 1, 2
