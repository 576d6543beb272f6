SELECT
    row_number() OVER (ORDER BY total_deposits DESC, user_id)::INTEGER AS position,
    user_id, username, phone, city, total_deposits, recharge_count, balance
FROM user_financials JOIN users USING (user_id)
WHERE total_deposits > 0
QUALIFY position <= 20
