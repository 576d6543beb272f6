-- Every pair of documents that shares a shingle is compared, so this suits small tables only.
WITH RECURSIVE texts AS (
    SELECT doc_id, words FROM ({{llm/document_words}})
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS first FROM texts WHERE len(words) > 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT own, other
    FROM (
        SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = own
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON own = member
)
SELECT
    doc_id,
    size AS n_shingles,
    min(member) AS component_id,
    (SELECT count(*) FROM links WHERE own = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
