SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, pulocationid, dolocationid
FROM yellow_trips
WHERE pulocationid NOT IN (SELECT locationid FROM zones)
   OR dolocationid NOT IN (SELECT locationid FROM zones)
