WITH counted AS (
    SELECT note_id, map(list(dimension), list(words)) AS words
    FROM (${note_word_counts})
    GROUP BY note_id
)
SELECT url, note_id, fetched_at,
       list_transform(range(256), lambda place: coalesce(words[place::INT], 0)::INT) AS word_counts
FROM (${current_notes}) LEFT JOIN counted USING (note_id)
