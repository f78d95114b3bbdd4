SELECT pulocationid, dolocationid, count(*) AS trips
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY 1000 * trips >= sum(trips) OVER ()
