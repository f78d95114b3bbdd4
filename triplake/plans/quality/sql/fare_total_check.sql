WITH gaps AS (
    SELECT filename, vendorid,
           (100 * (total_amount::DECIMAL(18, 2) - list_sum(
               [0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                congestion_surcharge]::DECIMAL(18, 2)[])))::BIGINT AS gap
    FROM yellow_trips
    WHERE total_amount IS NOT NULL
)
SELECT filename, vendorid, count(*) AS trips, count(*) FILTER (gap <> 0) AS mismatches,
       sum(gap)::BIGINT AS net_gap_cents, max(abs(gap)) AS max_gap_cents
FROM gaps
GROUP BY 1, 2
