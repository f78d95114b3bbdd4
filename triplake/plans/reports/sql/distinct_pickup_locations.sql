SELECT count(DISTINCT pulocationid) AS distinct_pulocationids FROM yellow_trips
