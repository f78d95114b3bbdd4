WITH keyed AS (
    SELECT *, min(filename) OVER (PARTITION BY five_field_key) AS kept_file
    FROM (${keyed_yellow_trips})
)
SELECT five_field_key AS unique_row_id, kept_file, filename, vendorid,
       tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       fare_amount, tip_amount, total_amount
FROM keyed AS later
WHERE filename > kept_file
  AND NOT EXISTS (SELECT 1 FROM keyed AS kept
                  WHERE kept.five_field_key = later.five_field_key
                    AND kept.filename = kept.kept_file AND kept.content = later.content)
