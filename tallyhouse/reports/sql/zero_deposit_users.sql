SELECT
    row_number() OVER (ORDER BY create_time DESC NULLS FIRST, user_id)::INTEGER AS position,
    user_id, username, phone, city, reg_channel, create_time, last_active_time
FROM users LEFT JOIN user_devices USING (user_id)
WHERE is_test = 0 AND user_id IN (SELECT user_id FROM user_financials WHERE total_deposits = 0)
QUALIFY position <= 100
