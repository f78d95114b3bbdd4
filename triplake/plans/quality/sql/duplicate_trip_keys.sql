SELECT seven_field_key AS unique_row_id, count(*) AS copies, count(DISTINCT filename) AS files,
       min(filename) AS first_file, max(filename) AS last_file, count(DISTINCT content) AS variants
FROM (${keyed_yellow_trips})
GROUP BY 1
HAVING count(*) > 1
