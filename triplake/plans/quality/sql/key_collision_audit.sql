SELECT five_field_key AS unique_row_id, count(*) AS row_count,
       count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                       pulocationid, dolocationid)) AS identities,
       count(DISTINCT (fare_amount, trip_distance)) AS fare_variants
FROM (${keyed_yellow_trips})
GROUP BY 1
HAVING identities > 1 OR fare_variants > 1
