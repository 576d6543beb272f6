SELECT
    user_id,
    max(seq) AS applied_seq,
    last(update_time ORDER BY seq) AS applied_time,
    last(amount ORDER BY seq) AS applied_balance,
    last(seq ORDER BY update_time NULLS FIRST, seq) AS newest_seq,
    max(update_time) AS newest_time,
    last(amount ORDER BY update_time NULLS FIRST, seq) AS newest_balance,
    (applied_balance::DECIMAL(28, 2) - newest_balance)::DECIMAL(28, 2) AS difference
FROM ({{feeds/staging_rows}})
WHERE feed = 'wallet' AND user_id IS NOT NULL
GROUP BY user_id
HAVING newest_time IS NOT NULL AND (applied_time IS NULL OR applied_time < newest_time)
