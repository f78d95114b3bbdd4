SELECT source AS filename,
       count(kind) AS data_lines,
       count(*) FILTER (kind = 'bad') AS bad_lines,
       count(*) FILTER (source > first_source) AS skipped_rows,
       count(*) FILTER (source = first_source) AS inserted_rows,
       inserted_rows - count(DISTINCT five_field_key) FILTER (source = first_source)
           AS surplus_copies,
       (sum(inserted_rows) OVER (PARTITION BY feed ORDER BY source))::BIGINT AS target_rows
FROM (${csv_rows})
LEFT JOIN (SELECT feed, line_id, five_field_key,
                  min(source) OVER (PARTITION BY feed, five_field_key) AS first_source
           FROM (${csv_trips})) USING (feed, line_id)
GROUP BY feed, source
