WITH places AS (
    SELECT feed, line_id, row_number() OVER (ORDER BY line_id) - 1 AS place
    FROM (${csv_rows})
    WHERE source = 'yellow_tripdata_2021-01.csv.gz' AND kind IS NOT NULL
)
SELECT place AS "index",
       vendorid::BIGINT AS vendorid,
       pickup AS tpep_pickup_datetime,
       dropoff AS tpep_dropoff_datetime,
       passenger_count,
       trip_distance::DOUBLE AS trip_distance,
       ratecodeid::BIGINT AS ratecodeid,
       store_and_fwd_flag,
       pulocationid::BIGINT AS pulocationid,
       dolocationid::BIGINT AS dolocationid,
       payment_type,
       fare_amount::DOUBLE AS fare_amount,
       extra::DOUBLE AS extra,
       mta_tax::DOUBLE AS mta_tax,
       tip_amount::DOUBLE AS tip_amount,
       tolls_amount::DOUBLE AS tolls_amount,
       improvement_surcharge::DOUBLE AS improvement_surcharge,
       total_amount::DOUBLE AS total_amount,
       congestion_surcharge::DOUBLE AS congestion_surcharge
FROM (${csv_trips}) JOIN places USING (feed, line_id)
WHERE kind = 'good'
