SELECT seq, row_number() OVER (ORDER BY seq) AS position, fetched_at, record
FROM (SELECT DISTINCT * FROM feed_records)
WHERE feed = 'deposits' AND package_id = 10 AND query_day = DATE '2024-02-03'
