-- The rows that warehouse loads of all files, in name order, leave in the targets.
SELECT * FROM (${csv_trips})
QUALIFY source = min(source) OVER (PARTITION BY feed, five_field_key)
