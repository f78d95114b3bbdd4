WITH files AS (
    SELECT feed, strptime(regexp_extract(source, '\d{4}-\d{2}'), '%Y-%m') AS first_day,
           count(kind) AS size
    FROM (${csv_rows})
    GROUP BY 1, 2
), calendar AS (
    SELECT feed,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT feed, first_day FROM files
          UNION SELECT taxi, strptime(year || month, '%Y%m') FROM backfill_manifest)
    GROUP BY feed
)
SELECT feed, strftime(first_day, '%Y-%m') AS month, coalesce(size, 0) AS data_lines,
       CASE WHEN size IS NULL THEN 'missing'
            WHEN size = 0 THEN 'empty'
            WHEN 2 * size < (SELECT avg(earlier.size) FROM files AS earlier
                             WHERE earlier.feed = calendar.feed AND earlier.size > 0
                               AND date_diff('month', earlier.first_day, calendar.first_day)
                                   BETWEEN 1 AND 3) THEN 'small'
            ELSE 'ok' END AS status
FROM calendar LEFT JOIN files USING (feed, first_day)
