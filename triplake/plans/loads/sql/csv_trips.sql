-- Every good or long line of both feeds as a typed row, with both row keys.
WITH named AS (
    SELECT feed, line_id, source, kind,
           map(list_transform(names, lambda name: regexp_replace(name, '^[tl]pep_', '')),
               list_transform(fields[:len(names)], lambda value: nullif(value, ''))) AS field
    FROM (${csv_rows})
    WHERE kind IN ('good', 'long')
), typed AS (
    SELECT feed, line_id, source, kind, regexp_replace(source, '\.gz$', '') AS filename,
           field['vendorid'] AS vendorid,
           field['pickup_datetime']::TIMESTAMP AS pickup,
           field['dropoff_datetime']::TIMESTAMP AS dropoff,
           field['passenger_count']::BIGINT AS passenger_count,
           field['trip_distance']::DECIMAL(18, 2) AS trip_distance,
           field['ratecodeid'] AS ratecodeid,
           field['store_and_fwd_flag'] AS store_and_fwd_flag,
           field['pulocationid'] AS pulocationid,
           field['dolocationid'] AS dolocationid,
           field['payment_type']::BIGINT AS payment_type,
           field['trip_type'] AS trip_type,
           field['fare_amount']::DECIMAL(18, 2) AS fare_amount,
           field['extra']::DECIMAL(18, 2) AS extra,
           field['mta_tax']::DECIMAL(18, 2) AS mta_tax,
           field['tip_amount']::DECIMAL(18, 2) AS tip_amount,
           field['tolls_amount']::DECIMAL(18, 2) AS tolls_amount,
           field['ehail_fee']::DECIMAL(18, 2) AS ehail_fee,
           field['improvement_surcharge']::DECIMAL(18, 2) AS improvement_surcharge,
           field['total_amount']::DECIMAL(18, 2) AS total_amount,
           field['congestion_surcharge']::DECIMAL(18, 2) AS congestion_surcharge
    FROM named
)
SELECT *,
       md5(concat(vendorid, pickup, dropoff, pulocationid, dolocationid,
                  regexp_replace(fare_amount::VARCHAR, '\.00$|(\.\d)0$', '\1'),
                  regexp_replace(trip_distance::VARCHAR, '\.00$|(\.\d)0$', '\1')))
           AS seven_field_key,
       md5(concat(vendorid, pickup || '+00', dropoff || '+00', pulocationid, dolocationid))
           AS five_field_key
FROM typed
