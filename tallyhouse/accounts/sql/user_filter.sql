WITH accounts AS (
    SELECT user_id, city, user_status, reg_channel, reg_source, agent_status, total_deposits
    FROM ({{accounts/account_view}})
)
SELECT 'city' AS filter_set, * FROM accounts WHERE city = 'Zelvopur' AND user_status = 0
UNION ALL
SELECT 'agents', * FROM accounts WHERE agent_status = 3 AND reg_source = 'Android' AND total_deposits BETWEEN 500 AND 10000
UNION ALL
SELECT 'unpaid', * FROM accounts WHERE reg_channel = 'Promotion' AND total_deposits <= 0
