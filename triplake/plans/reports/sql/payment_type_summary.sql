SELECT feed,
       CASE WHEN payment_type IS NULL THEN 'missing'
            WHEN payment_type BETWEEN 1 AND 6
                THEN ['card', 'cash', 'no charge', 'dispute', 'unknown', 'voided'][payment_type]
            ELSE 'undocumented' END AS payment,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS trip_share,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(tip_amount) AS avg_tip
FROM (${unified_trips})
GROUP BY 1, 2
