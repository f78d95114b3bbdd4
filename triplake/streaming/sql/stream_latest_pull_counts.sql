WITH counts AS (
    SELECT *, CASE WHEN json_type(document, '$.pull_count') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(document ->> '$.pull_count' AS BIGINT) END AS pulls
    FROM (${registry_objects})
)
SELECT image_name, count(*) AS responses,
       last(pulls ORDER BY fetched_at, response_id) FILTER (pulls IS NOT NULL) AS downloads,
       max(fetched_at) FILTER (pulls IS NOT NULL) AS fetched_at
FROM counts
GROUP BY image_name
