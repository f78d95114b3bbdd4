-- The scan cost without files and bytes, which depend on how the tables were written.
WITH trips AS (
    SELECT vendorid, tpep_dropoff_datetime::DATE AS day,
           day BETWEEN DATE '2024-03-01' AND DATE '2024-03-15' AS in_range
    FROM yellow_trips
)
SELECT 'regular' AS layout, 1::BIGINT AS partitions_kept, count(*) AS rows_kept,
       count(*) FILTER (in_range AND vendorid = 1) AS rows_matched
FROM trips
UNION ALL
SELECT unnest(['partitioned', 'clustered']), count(DISTINCT day), count(*),
       count(*) FILTER (vendorid = 1)
FROM trips WHERE in_range
