SELECT filename,
       CASE WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'null_location'
            WHEN p.locationid IS NULL OR d.locationid IS NULL THEN 'unknown_location'
            ELSE 'accepted' END AS verdict,
       count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM yellow_trips AS t
LEFT JOIN zones AS p ON t.pulocationid = p.locationid
LEFT JOIN zones AS d ON t.dolocationid = d.locationid
GROUP BY 1, 2
