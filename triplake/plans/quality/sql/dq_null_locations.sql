SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, pulocationid, dolocationid
FROM yellow_trips
WHERE pulocationid IS NULL OR dolocationid IS NULL
