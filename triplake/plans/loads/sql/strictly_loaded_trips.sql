-- The rows that strict loads of all files, in name order, leave in the targets.
SELECT * FROM (${csv_trips})
WHERE source NOT IN (SELECT source FROM (${csv_rows}) WHERE kind IN ('long', 'bad'))
QUALIFY source = min(source) OVER (PARTITION BY feed, seven_field_key)
