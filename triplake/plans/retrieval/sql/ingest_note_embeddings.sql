SELECT note_id, dimension, url,
       words / sqrt(sum(words * words) OVER (PARTITION BY note_id)) AS weight
FROM (${note_word_counts}) JOIN release_notes USING (note_id)
