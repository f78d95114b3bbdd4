SELECT seven_field_key AS unique_row_id,
       filename,
       vendorid,
       pickup AS lpep_pickup_datetime,
       dropoff AS lpep_dropoff_datetime,
       store_and_fwd_flag,
       ratecodeid,
       pulocationid,
       dolocationid,
       passenger_count::INT AS passenger_count,
       trip_distance::DOUBLE AS trip_distance,
       fare_amount::DOUBLE AS fare_amount,
       extra::DOUBLE AS extra,
       mta_tax::DOUBLE AS mta_tax,
       tip_amount::DOUBLE AS tip_amount,
       tolls_amount::DOUBLE AS tolls_amount,
       ehail_fee::DOUBLE AS ehail_fee,
       improvement_surcharge::DOUBLE AS improvement_surcharge,
       total_amount::DOUBLE AS total_amount,
       payment_type::INT AS payment_type,
       trip_type::INT AS trip_type,
       congestion_surcharge::DOUBLE AS congestion_surcharge
FROM (${strictly_loaded_trips})
WHERE feed = 'green'
