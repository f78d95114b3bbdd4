SELECT seven_field_key AS unique_row_id,
       filename,
       vendorid,
       pickup AS tpep_pickup_datetime,
       dropoff AS tpep_dropoff_datetime,
       passenger_count::INT AS passenger_count,
       trip_distance::DOUBLE AS trip_distance,
       ratecodeid,
       store_and_fwd_flag,
       pulocationid,
       dolocationid,
       payment_type::INT AS payment_type,
       fare_amount::DOUBLE AS fare_amount,
       extra::DOUBLE AS extra,
       mta_tax::DOUBLE AS mta_tax,
       tip_amount::DOUBLE AS tip_amount,
       tolls_amount::DOUBLE AS tolls_amount,
       improvement_surcharge::DOUBLE AS improvement_surcharge,
       total_amount::DOUBLE AS total_amount,
       congestion_surcharge::DOUBLE AS congestion_surcharge
FROM (${strictly_loaded_trips})
WHERE feed = 'yellow'
