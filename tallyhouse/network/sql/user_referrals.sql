SELECT
    inviter_user_id,
    row_number() OVER (PARTITION BY inviter_user_id ORDER BY create_time DESC NULLS FIRST, user_id) AS position,
    user_id, username, phone, city, create_time, total_deposits, balance
FROM ({{accounts/account_view}})
WHERE inviter_user_id IS NOT NULL
