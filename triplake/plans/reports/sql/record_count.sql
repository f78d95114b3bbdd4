SELECT count(*) AS record_count FROM yellow_trips
