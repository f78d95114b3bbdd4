WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (filename, store_and_fwd_flag,
                              tpep_pickup_datetime, tpep_dropoff_datetime))::DOUBLE
    FROM yellow_trips
)
SELECT column_name, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
