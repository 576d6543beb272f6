WITH raw_values AS (SELECT cells[1] AS raw FROM roster_rows),
keyed (table_name, user_id, rest) AS (
    SELECT 'users', user_id, '' FROM users
    UNION ALL SELECT 'user_financials', user_id, '' FROM user_financials
    UNION ALL SELECT 'user_agents', user_id, '' FROM user_agents
    UNION ALL SELECT 'user_devices', user_id, '' FROM user_devices
    UNION ALL SELECT 'user_im', user_id, '' FROM user_im
    UNION ALL SELECT 'user_followup', user_id, '' FROM user_followup
    UNION ALL SELECT 'wallet_details', user_id, '' FROM wallet_details
    UNION ALL SELECT 'ledger_entries', user_id, feed || ' ' || create_time FROM ledger_entries
    UNION ALL SELECT 'roster_rows', as_id, '' FROM ({{functions/parsed_text}})
),
counts AS (
    SELECT
        table_name,
        count(keyed.table_name) AS rows_checked,
        count(keyed.table_name) FILTER (user_id IS NULL OR rest IS NULL) AS null_key,
        count(user_id || ' ' || rest) - count(DISTINCT user_id || ' ' || rest) AS duplicate_key,
        if(table_name IN ('users', 'roster_rows'), NULL, count(keyed.table_name) - count(known.user_id)) AS no_user
    FROM unnest(['users', 'user_financials', 'user_agents', 'user_devices', 'user_im', 'user_followup',
                 'wallet_details', 'ledger_entries', 'roster_rows']) AS names (table_name)
    LEFT JOIN keyed USING (table_name)
    LEFT JOIN (SELECT DISTINCT user_id FROM users) AS known USING (user_id)
    GROUP BY table_name
)
SELECT table_name, rule, rows_checked, violations
FROM counts UNPIVOT (violations FOR rule IN (null_key, duplicate_key, no_user))
UNION ALL
SELECT 'user_agents', 'unknown_inviter', count(*), count(*) FILTER (inviter_user_id <> 0 AND known.user_id IS NULL)
FROM user_agents LEFT JOIN (SELECT DISTINCT user_id FROM users) AS known ON known.user_id = inviter_user_id
