WITH entries AS (
    SELECT entry_id, taxi || '_tripdata_' || year || '-' || month || '.csv' AS filename,
           taxi || '_tripdata_' || year || '_' || month AS month_table
    FROM backfill_manifest
), files AS (
    SELECT source, count(*) FILTER (kind IN ('good', 'long')) AS rows_read,
           count(*) FILTER (kind = 'bad') AS bad_lines
    FROM (${csv_rows}) GROUP BY source
), inserted AS (
    SELECT entry_id, count(*) AS rows_inserted, sum(total_amount) AS total_inserted
    FROM (SELECT entry_id, total_amount
          FROM entries JOIN (${csv_trips}) USING (filename)
          QUALIFY entry_id = min(entry_id) OVER (PARTITION BY feed, five_field_key))
    GROUP BY entry_id
)
SELECT entry_id, filename, month_table,
       CASE WHEN source IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       coalesce(rows_read, 0) AS rows_read, coalesce(bad_lines, 0) AS bad_lines,
       coalesce(rows_inserted, 0) AS rows_inserted,
       coalesce(total_inserted, 0)::DOUBLE AS total_inserted
FROM entries
LEFT JOIN files ON source = filename || '.gz'
LEFT JOIN inserted USING (entry_id)
