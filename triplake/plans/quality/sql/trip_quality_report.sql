WITH faults AS (
    SELECT filename,
           pulocationid IS NULL OR dolocationid IS NULL AS null_location,
           (pulocationid IS NOT NULL AND p.locationid IS NULL)
               OR (dolocationid IS NOT NULL AND d.locationid IS NULL) AS unknown_location,
           coalesce(dropoff_datetime < pickup_datetime, true) AS bad_time,
           coalesce(trip_distance < 0 OR trip_distance >= 100, true) AS bad_distance,
           coalesce(fare_amount = 0, false) AS zero_fare,
           coalesce(total_amount < 0, false) AS negative_total,
           coalesce(vendorid NOT BETWEEN 1 AND 2 OR ratecodeid NOT BETWEEN 1 AND 6
                    OR payment_type NOT BETWEEN 1 AND 6, false) AS undocumented_code
    FROM (${unified_trips}) AS t
    LEFT JOIN zones AS p ON t.pulocationid = p.locationid
    LEFT JOIN zones AS d ON t.dolocationid = d.locationid
)
SELECT filename, count(*) AS total_rows,
       count(*) FILTER (null_location) AS null_location,
       count(*) FILTER (unknown_location) AS unknown_location,
       count(*) FILTER (bad_time) AS bad_time,
       count(*) FILTER (bad_distance) AS bad_distance,
       count(*) FILTER (zero_fare) AS zero_fare,
       count(*) FILTER (negative_total) AS negative_total,
       count(*) FILTER (undocumented_code) AS undocumented_code,
       count(*) FILTER (NOT (null_location OR unknown_location OR bad_time OR bad_distance
                             OR zero_fare OR negative_total OR undocumented_code)) AS clean_rows
FROM faults
GROUP BY filename
