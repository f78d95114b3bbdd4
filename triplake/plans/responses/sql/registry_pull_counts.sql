SELECT response_id, image_name, document IS NOT NULL AS parsed,
       CASE WHEN NOT json_exists(document, '$.pull_count') THEN 'Not available'
            ELSE document ->> '$.pull_count' END AS downloads
FROM (${registry_objects})
