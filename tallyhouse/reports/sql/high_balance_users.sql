SELECT
    row_number() OVER (ORDER BY balance DESC NULLS FIRST, user_id)::INTEGER AS position,
    user_id, username, phone, city, balance, total_deposits, total_withdrawals, frozen_amount
FROM user_financials JOIN users USING (user_id)
QUALIFY position <= 20
