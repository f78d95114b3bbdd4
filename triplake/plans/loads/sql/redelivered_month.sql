WITH first_trips AS (SELECT * FROM (${warehouse_trips}) WHERE feed = 'yellow'),
second_rows AS (
    WITH yellow_csv_lines AS (SELECT * FROM yellow_redelivered_lines)
    SELECT * FROM (${csv_rows}) WHERE feed = 'yellow'
), second_trips AS (
    WITH yellow_csv_lines AS (SELECT * FROM yellow_redelivered_lines)
    SELECT * FROM (${csv_trips}) WHERE feed = 'yellow'
), deliveries AS (
    SELECT again, five_field_key AS key, source, count(*) AS n, sum(total_amount) AS total,
           list_sort(list(row(vendorid, pickup, dropoff, passenger_count, trip_distance, ratecodeid,
                              store_and_fwd_flag, pulocationid, dolocationid, payment_type,
                              fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                              improvement_surcharge, total_amount,
                              congestion_surcharge)::VARCHAR)) AS content
    FROM (SELECT false AS again, * FROM first_trips UNION ALL SELECT true, * FROM second_trips)
    GROUP BY 1, 2, 3
), judged AS (
    SELECT sent.*,
           CASE WHEN held.key IS NULL
                     AND sent.source = min(sent.source) OVER (PARTITION BY sent.key) THEN 'added'
                WHEN held.source = sent.source AND held.content != sent.content THEN 'replaced'
                ELSE 'skipped' END AS fate
    FROM deliveries AS sent LEFT JOIN deliveries AS held ON held.key = sent.key AND NOT held.again
    WHERE sent.again
), facts AS (
    SELECT source, fate, n, NULL AS total FROM judged
    UNION ALL SELECT source, 'stored', n, total FROM judged WHERE fate != 'skipped'
    UNION ALL SELECT source, 'stored', n, total FROM deliveries
              WHERE NOT again AND key NOT IN (SELECT key FROM judged WHERE fate = 'replaced')
    UNION ALL SELECT source, kind, 1, NULL FROM second_rows
    UNION ALL SELECT filename, NULL, 0, NULL FROM yellow_csv_lines
)
SELECT source AS filename,
       coalesce(sum(n) FILTER (fate = 'added'), 0)::BIGINT AS added,
       coalesce(sum(n) FILTER (fate = 'skipped'), 0)::BIGINT AS skipped,
       coalesce(sum(n) FILTER (fate = 'replaced'), 0)::BIGINT AS replaced,
       count(*) FILTER (fate = 'bad') AS bad_lines,
       coalesce(sum(n) FILTER (fate = 'stored'), 0)::BIGINT AS row_count,
       coalesce(sum(total), 0)::DOUBLE AS total_amount
FROM facts
GROUP BY source
