WITH earlier AS (
    SELECT locationid, nullif(nullif(borough, ''), 'N/A') AS borough,
           nullif(nullif(zone, ''), 'N/A') AS zone
    FROM zones
), later AS (
    SELECT * FROM (${zone_lookup_rows})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY locationid)
), changes AS (
    SELECT coalesce(earlier.locationid, later.locationid) AS locationid,
           CASE WHEN earlier.locationid IS NULL THEN 'added'
                WHEN later.locationid IS NULL THEN 'removed'
                WHEN earlier.borough IS DISTINCT FROM later.borough
                  OR earlier.zone IS DISTINCT FROM later.zone THEN 'changed' END AS change,
           earlier.borough AS old_borough, earlier.zone AS old_zone,
           later.borough AS new_borough, later.zone AS new_zone
    FROM earlier FULL JOIN later ON earlier.locationid = later.locationid
)
SELECT *, (SELECT count(*) FROM yellow_trips
           WHERE locationid IN (pulocationid, dolocationid)) AS trips
FROM changes
WHERE change IS NOT NULL
