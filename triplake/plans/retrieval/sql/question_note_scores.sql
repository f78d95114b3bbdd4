-- The cosine of every question and note that share a dimension.
WITH notes AS (
    SELECT *, sqrt(sum(words * words) OVER (PARTITION BY note_id)) AS norm
    FROM (${note_word_counts})
), prompts AS (
    SELECT question_id, ('0x' || md5(lower(word))[:2])::INT AS dimension, count(*) AS words,
           sqrt(sum(words * words) OVER (PARTITION BY question_id)) AS norm
    FROM (SELECT question_id, unnest(regexp_extract_all(prompt, '[A-Za-z0-9]+')) AS word
          FROM questions)
    GROUP BY 1, 2
)
SELECT question_id, note_id,
       sum(prompts.words * notes.words) / any_value(prompts.norm * notes.norm) AS score
FROM prompts JOIN notes USING (dimension)
GROUP BY 1, 2
