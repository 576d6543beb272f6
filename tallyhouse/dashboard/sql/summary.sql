SELECT
    count(*) AS total_users,
    count(*) FILTER (user_status = 0) AS active_users,
    count(*) FILTER (user_status = 1) AS banned_users,
    count(*) FILTER (is_test = 1) AS test_users,
    (SELECT coalesce(sum(amount), 0) FROM ledger_entries WHERE feed = 'deposits')::DECIMAL(28, 2) AS total_deposits,
    (SELECT coalesce(sum(amount), 0) FROM ledger_entries WHERE feed = 'withdrawals')::DECIMAL(28, 2) AS total_withdrawals,
    (SELECT coalesce(sum(balance), 0) FROM wallet_details)::DECIMAL(28, 2) AS total_balance,
    (SELECT count(*) FROM ledger_entries WHERE feed = 'deposits') AS total_recharges,
    0 AS approved_agents,
    0 AS total_frozen,
    0 AS avg_deposit
FROM users
