-- How many of each note's words fall into each dimension.
SELECT note_id, ('0x' || md5(lower(word))[:2])::INT AS dimension, count(*) AS words
FROM (SELECT note_id, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word FROM release_notes)
GROUP BY 1, 2
