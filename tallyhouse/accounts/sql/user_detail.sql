SELECT * EXCLUDE (agent_user_id, direct_parent)
FROM ({{accounts/account_view}})
WHERE user_id IN (SELECT user_id FROM account_requests)
