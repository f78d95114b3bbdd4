WITH cells AS (
    SELECT source, unnest(names) AS column_name, nullif(unnest(fields[:len(names)]), '') AS value
    FROM (${csv_rows})
    WHERE kind IS NOT NULL AND len(fields) >= len(names)
)
SELECT source AS filename, column_name, count(value) AS value_count,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,9}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,9}|-?[0-9]{0,9}\.[0-9]{1,2}'))
                THEN 'double'
            WHEN bool_and(coalesce(try_cast(value AS TIMESTAMP_S)::VARCHAR, '') = value)
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY 1, 2
