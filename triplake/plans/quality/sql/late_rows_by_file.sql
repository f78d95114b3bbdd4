SELECT filename,
       date_diff('month', date_trunc('month', pickup_datetime),
                 strptime(regexp_extract(filename, '\d{4}-\d{2}'), '%Y-%m'))::INT AS months_late,
       count(*) AS trips,
       count(DISTINCT pickup_datetime::DATE) AS pickup_days,
       count(*) FILTER (store_and_fwd_flag = 'Y') AS held_back
FROM (${unified_trips})
GROUP BY 1, 2
