SELECT
    feed, chunk_no,
    count(*)::INTEGER AS row_count,
    min(create_time) AS first_time,
    max(create_time) AS last_time,
    sum(entries.amount)::DECIMAL(28, 2) AS amount,
    min(entries.amount) >= 0 AS accepted,
    if(accepted, row_count, 0) AS accepted_rows
FROM (
    SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY create_time, user_id) - 1) // 200 AS chunk_no FROM ledger_entries
) AS entries
GROUP BY feed, chunk_no
