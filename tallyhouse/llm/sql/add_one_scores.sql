-- The token counts and the add-one yardstick of the language model's scores.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' end')) AS token
    FROM ({{llm/document_words}}) JOIN folds USING (doc_id)
),
counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
