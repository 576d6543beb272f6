SELECT
    seq, feed, user_id, username, phone, amount, status, channel, create_time, update_time,
    CASE WHEN user_id IS NULL THEN 'bad_id' WHEN feed <> 'wallet' AND create_time IS NULL THEN 'bad_time' END AS reject_reason
FROM ({{feeds/staging_rows}})
