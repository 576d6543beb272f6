-- The ledger after all records; a stored row takes part as a record before all others.
SELECT
    feed, user_id, create_time,
    first(username ORDER BY seq NULLS FIRST) AS username,
    first(phone ORDER BY seq NULLS FIRST) AS phone,
    last(amount ORDER BY seq NULLS FIRST) AS amount,
    last(status ORDER BY seq NULLS FIRST) AS status,
    first(channel ORDER BY seq NULLS FIRST) AS channel,
    last(update_time ORDER BY seq NULLS FIRST) AS update_time,
    count(seq) = count(*) AS is_new,
    count(seq) AS records,
    max(status) FILTER (seq IS NULL) AS stored_status
FROM (SELECT * FROM ledger_entries UNION ALL BY NAME SELECT * FROM ({{feeds/payment_records}}))
GROUP BY feed, user_id, create_time
