SELECT feed, filename, vendorid,
       coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
       coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
       store_and_fwd_flag, ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, payment_type, trip_type, congestion_surcharge
FROM (SELECT 'yellow' AS feed, * FROM yellow_trips
      UNION ALL BY NAME
      SELECT 'green' AS feed, * FROM green_trips)
