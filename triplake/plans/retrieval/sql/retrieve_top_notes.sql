SELECT question_id,
       row_number() OVER (PARTITION BY question_id
                          ORDER BY round(score, 9) DESC, note_id)::INT AS rank,
       note_id, url, score
FROM (${question_note_scores}) JOIN (${current_notes}) USING (note_id)
QUALIFY rank <= 5
