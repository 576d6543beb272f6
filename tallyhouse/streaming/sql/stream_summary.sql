WITH ledger AS ({{feeds/synced_ledger}})
SELECT
    count(*) AS total_users,
    count(*) FILTER (user_status = 0) AS active_users,
    (SELECT ifnull(sum(amount), 0) FROM ledger WHERE feed = 'deposits')::DECIMAL(28, 2) AS total_deposits,
    (SELECT ifnull(sum(amount), 0) FROM ledger WHERE feed = 'withdrawals')::DECIMAL(28, 2) AS total_withdrawals,
    (SELECT count(*) FROM ledger WHERE feed = 'deposits') AS total_recharges,
    (SELECT ifnull(sum(balance), 0) FROM ({{feeds/sync_wallet}}))::DECIMAL(28, 2) AS total_balance
FROM ({{feeds/discover_feed_users}})
