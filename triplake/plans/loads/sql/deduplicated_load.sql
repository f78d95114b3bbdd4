SELECT line_id,
       filename,
       vendorid::BIGINT AS vendorid,
       pickup AS lpep_pickup_datetime,
       dropoff AS lpep_dropoff_datetime,
       store_and_fwd_flag,
       ratecodeid::BIGINT AS ratecodeid,
       pulocationid::BIGINT AS pulocationid,
       dolocationid::BIGINT AS dolocationid,
       passenger_count,
       trip_distance::DOUBLE AS trip_distance,
       fare_amount::DOUBLE AS fare_amount,
       extra::DOUBLE AS extra,
       mta_tax::DOUBLE AS mta_tax,
       tip_amount::DOUBLE AS tip_amount,
       tolls_amount::DOUBLE AS tolls_amount,
       ehail_fee::DOUBLE AS ehail_fee,
       improvement_surcharge::DOUBLE AS improvement_surcharge,
       total_amount::DOUBLE AS total_amount,
       payment_type,
       trip_type::BIGINT AS trip_type,
       congestion_surcharge::DOUBLE AS congestion_surcharge
FROM (${csv_trips})
WHERE feed = 'green'
QUALIFY row_number() OVER (
    PARTITION BY vendorid::BIGINT, pickup, dropoff, pulocationid::BIGINT, dolocationid::BIGINT,
                 fare_amount, trip_distance
    ORDER BY filename, line_id) = 1
