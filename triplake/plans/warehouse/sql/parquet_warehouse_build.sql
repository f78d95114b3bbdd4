SELECT unnest(['external', 'regular', 'clustered']) AS layout, *
FROM (SELECT count(*) AS record_count, count(DISTINCT pulocationid) AS distinct_pulocationids,
             count(DISTINCT tpep_dropoff_datetime::DATE) AS dropoff_days
      FROM yellow_trips
      WHERE filename GLOB 'yellow_tripdata_2024-0[1-6].parquet')
