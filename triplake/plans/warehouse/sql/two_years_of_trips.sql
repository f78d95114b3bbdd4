-- The readable lines of the yellow files of 2019 and 2020.
SELECT vendorid::BIGINT AS vendorid, pickup, total_amount
FROM (${csv_trips})
WHERE source GLOB 'yellow_tripdata_2019-*' OR source GLOB 'yellow_tripdata_2020-*'
