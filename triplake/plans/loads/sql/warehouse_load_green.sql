SELECT five_field_key AS unique_row_id,
       filename,
       vendorid,
       pickup AS lpep_pickup_datetime,
       dropoff AS lpep_dropoff_datetime,
       store_and_fwd_flag,
       ratecodeid,
       pulocationid,
       dolocationid,
       passenger_count,
       trip_distance::DECIMAL(38, 9) AS trip_distance,
       fare_amount::DECIMAL(38, 9) AS fare_amount,
       extra::DECIMAL(38, 9) AS extra,
       mta_tax::DECIMAL(38, 9) AS mta_tax,
       tip_amount::DECIMAL(38, 9) AS tip_amount,
       tolls_amount::DECIMAL(38, 9) AS tolls_amount,
       ehail_fee::DECIMAL(38, 9) AS ehail_fee,
       improvement_surcharge::DECIMAL(38, 9) AS improvement_surcharge,
       total_amount::DECIMAL(38, 9) AS total_amount,
       payment_type,
       trip_type,
       congestion_surcharge::DECIMAL(38, 9) AS congestion_surcharge
FROM (${warehouse_trips})
WHERE feed = 'green'
