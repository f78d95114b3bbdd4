SELECT tpep_dropoff_datetime::DATE AS day, vendorid, count(*) AS trip_count
FROM (SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                      pulocationid, dolocationid
      FROM yellow_trips)
GROUP BY 1, 2
