WITH hits AS (
    SELECT question_id, note_id,
           row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, note_id) AS rank
    FROM (${question_note_scores})
    QUALIFY rank <= 3
)
SELECT question_id,
       coalesce(list(note_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS note_ids,
       concat_ws(repeat(chr(10), 2), system_message,
                 string_agg(text, repeat(chr(10), 2) ORDER BY rank), prompt) AS full_prompt
FROM questions LEFT JOIN hits USING (question_id) LEFT JOIN release_notes USING (note_id)
GROUP BY question_id, system_message, prompt
