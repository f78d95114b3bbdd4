SELECT 'yellow_tripdata_partitioned' AS table_name,
       coalesce(strftime(pickup, '%Y%m%d'), '__NULL__') AS partition_id, count(*) AS total_rows
FROM (${two_years_of_trips})
GROUP BY 2
ORDER BY total_rows DESC, partition_id
