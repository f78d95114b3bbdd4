-- The yellow trips with both row keys, and everything but the file name as one value.
SELECT *,
       md5(concat(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                  regexp_replace(printf('%.2f', fare_amount + 0), '\.00$|(\.\d)0$', '\1'),
                  regexp_replace(printf('%.2f', trip_distance + 0), '\.00$|(\.\d)0$', '\1')))
           AS seven_field_key,
       md5(concat(vendorid, tpep_pickup_datetime || '+00', tpep_dropoff_datetime || '+00',
                  pulocationid, dolocationid)) AS five_field_key,
       json_array(*COLUMNS(* EXCLUDE (filename)))::VARCHAR AS content
FROM yellow_trips
