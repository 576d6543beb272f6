SELECT feed AS target, user_id, create_time, username, phone, amount, status, channel, update_time
FROM ({{feeds/synced_ledger}})
UNION ALL BY NAME
SELECT 'users' AS target, user_id, create_time, username, phone, update_time FROM ({{feeds/discover_feed_users}})
UNION ALL BY NAME
SELECT 'wallet' AS target, user_id, username, phone, balance AS amount, update_time FROM ({{feeds/sync_wallet}})
