-- For vectors of one length that 16 divides.
WITH RECURSIVE points AS (
    SELECT
        vec_id, label, part,
        [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding[part * width + 1 : (part + 1) * width]] AS point
    FROM (SELECT *, len(embedding) // 16 AS width, unnest(range(16)) AS part FROM ({{llm/finite_embeddings}}))
),
seeds AS (
    SELECT 2 AS rounds_left, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM points
    QUALIFY entry < 64
),
{{llm/lloyd_rounds}}
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM last_centres) AS codebooks_sha256
FROM nearest
GROUP BY vec_id, label
