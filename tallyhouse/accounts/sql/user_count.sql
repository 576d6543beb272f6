WITH accounts AS (
    SELECT *, contains(lower(username), 'ka') OR contains(lower(phone), 'ka') AS found FROM ({{accounts/account_view}})
)
SELECT 'all' AS filter_set, count(*) AS total FROM accounts
UNION ALL SELECT 'search', count(*) FROM accounts WHERE found
UNION ALL SELECT 'banned', count(*) FROM accounts WHERE user_status = 1 AND reg_source = 'h5'
UNION ALL SELECT 'agents', count(*) FROM accounts WHERE found AND agent_status = 3 AND total_deposits >= 0
UNION ALL SELECT 'reversed', count(*) FROM accounts WHERE total_deposits BETWEEN 1000 AND 500
