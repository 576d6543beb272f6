SELECT
    user_id,
    first(username ORDER BY seq NULLS FIRST) AS username,
    first(phone ORDER BY seq NULLS FIRST) AS phone,
    last(balance ORDER BY seq NULLS FIRST) AS balance,
    ifnull(max(total_deposits), 0) AS total_deposits,
    ifnull(max(total_withdrawals), 0) AS total_withdrawals,
    last(update_time ORDER BY seq NULLS FIRST) AS update_time,
    count(seq) = count(*) AS is_new
FROM (
    SELECT * FROM wallet_details
    UNION ALL BY NAME
    SELECT *, amount AS balance FROM ({{feeds/staging_rows}}) WHERE feed = 'wallet' AND user_id IS NOT NULL
)
GROUP BY user_id
