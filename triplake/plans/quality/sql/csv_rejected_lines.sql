SELECT source AS filename, line_id,
       row_number() OVER (PARTITION BY source ORDER BY line_id) AS line_number,
       CASE WHEN kind = 'long' THEN 'surplus_fields'
            WHEN len(fields) < len(names) THEN 'too_few_fields' ELSE 'bad_value' END AS reason,
       CASE WHEN len(fields) >= len(names) THEN names[list_position(fits, false)] END AS bad_field,
       line
FROM (${csv_rows})
QUALIFY kind IN ('long', 'bad')
