SELECT
    row_number() OVER (ORDER BY create_time DESC NULLS FIRST, user_id) AS position,
    user_id, username, phone, email, city, gender, user_status, is_test, reg_channel, reg_source, create_time,
    balance, total_deposits, total_withdrawals, frozen_amount, recharge_count,
    agent_status, agent_level, member_level, last_active_time,
    count(*) OVER () AS total
FROM ({{accounts/account_view}})
WHERE user_status = 0 AND total_deposits >= 0
QUALIFY position BETWEEN 51 AND 100
