SELECT
    row_number() OVER (ORDER BY total_withdrawals DESC, user_id)::INTEGER AS position,
    user_id, username, phone, city, total_withdrawals, total_deposits, balance
FROM user_financials JOIN users USING (user_id)
WHERE total_withdrawals > 0
QUALIFY position <= 20
