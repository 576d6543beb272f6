SELECT
    row_number() OVER (ORDER BY last_active_time, user_id)::INTEGER AS position,
    user_id, username, phone, city, last_active_time, balance, total_deposits
FROM user_devices JOIN users USING (user_id) JOIN user_financials USING (user_id)
WHERE user_status = 0 AND last_active_time < TIMESTAMP '2024-01-25'
QUALIFY position <= 100
