SELECT five_field_key AS unique_row_id,
       filename,
       vendorid,
       pickup AS tpep_pickup_datetime,
       dropoff AS tpep_dropoff_datetime,
       passenger_count,
       trip_distance::DECIMAL(38, 9) AS trip_distance,
       ratecodeid,
       store_and_fwd_flag,
       pulocationid,
       dolocationid,
       payment_type,
       fare_amount::DECIMAL(38, 9) AS fare_amount,
       extra::DECIMAL(38, 9) AS extra,
       mta_tax::DECIMAL(38, 9) AS mta_tax,
       tip_amount::DECIMAL(38, 9) AS tip_amount,
       tolls_amount::DECIMAL(38, 9) AS tolls_amount,
       improvement_surcharge::DECIMAL(38, 9) AS improvement_surcharge,
       total_amount::DECIMAL(38, 9) AS total_amount,
       congestion_surcharge::DECIMAL(38, 9) AS congestion_surcharge
FROM (${warehouse_trips})
WHERE feed = 'yellow'
