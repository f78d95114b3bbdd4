-- The lines of the lookup's new edition that have three CSV fields and an integer id.
WITH raw AS (
    SELECT line_id,
           regexp_extract(line, '^("?-?[0-9]{1,9}"?),("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$',
                          ['id', 'borough', 'zone']) AS part
    FROM zone_csv_lines
), unquoted AS (
    SELECT line_id,
           list_transform([part.id, part.borough, part.zone], lambda text: nullif(nullif(
               CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END,
               ''), 'N/A')) AS field
    FROM raw
    WHERE part.id <> ''
)
SELECT line_id, field[1]::BIGINT AS locationid, field[2] AS borough, field[3] AS zone
FROM unquoted
