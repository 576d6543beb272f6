-- One row per seq and top-level name of the records that are JSON objects; of a repeated name the last.
SELECT
    seq, feed, fetched_at, item.key AS name,
    CASE
        WHEN item.type = 'VARCHAR' THEN 'text'
        WHEN item.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN item.type = 'NULL' THEN 'null'
        ELSE 'other'
    END AS kind,
    CASE kind WHEN 'text' THEN item.value ->> '$' WHEN 'number' THEN regexp_replace(item.value ->> '$', '\.0$', '') END AS text
FROM (SELECT DISTINCT seq, feed, fetched_at, if(json_valid(record), record, 'null') AS document FROM feed_records),
    json_each(document) AS item
WHERE json_type(document) = 'OBJECT'
QUALIFY item.id = max(item.id) OVER (PARTITION BY seq, item.key)
