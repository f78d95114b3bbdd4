-- Every archived CSV line with its feed's field names, its values, which of them fit, and its
-- kind: good, long, bad, or null for a header or an empty line.
WITH lines AS (
    SELECT 'yellow' AS feed, *,
           ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
            'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
            'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount', 'congestion_surcharge'] AS names
    FROM yellow_csv_lines
    UNION ALL
    SELECT 'green', *,
           ['vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
            'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance',
            'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
            'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
            'congestion_surcharge']
    FROM green_csv_lines
), checked AS (
    SELECT *, list_transform(names, lambda name, place: CASE
        WHEN fields[place] = '' OR name = 'store_and_fwd_flag' THEN true
        WHEN name LIKE '%datetime' THEN
            regexp_full_match(fields[place], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND coalesce(try_cast(fields[place] AS TIMESTAMP)::VARCHAR = fields[place], false)
        WHEN regexp_matches(name, '(id|_count|_type)$') THEN
            regexp_full_match(fields[place], '-?[0-9]{1,9}')
        ELSE regexp_full_match(fields[place], '-?[0-9]{1,9}|-?[0-9]{0,9}\.[0-9]{1,2}')
    END) AS fits
    FROM (SELECT *, string_split(line, ',') AS fields FROM lines)
)
SELECT feed, line_id, filename AS source, line, names, fields, fits,
       CASE WHEN line = '' OR starts_with(line, 'VendorID') THEN NULL
            WHEN len(fields) < len(names) OR list_contains(fits, false) THEN 'bad'
            WHEN len(fields) > len(names) THEN 'long'
            ELSE 'good' END AS kind
FROM checked
