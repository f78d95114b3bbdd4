SELECT feed, pickup::DATE AS pickup_day, count(*) AS row_count,
       count(DISTINCT five_field_key) AS key_count, count(DISTINCT filename) AS file_count,
       sum(total_amount)::DOUBLE AS total_amount
FROM (${warehouse_trips})
GROUP BY 1, 2
