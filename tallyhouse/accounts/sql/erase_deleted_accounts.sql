WITH stored AS (
    SELECT feed AS target, user_id, create_time, username, phone, amount, status FROM ledger_entries
    UNION ALL BY NAME
    SELECT 'wallet' AS target, user_id, username, phone, balance AS amount FROM wallet_details
),
deleted AS (
    SELECT user_id FROM account_requests WHERE operation = 'delete'
    UNION
    SELECT user_id FROM stored ANTI JOIN users USING (user_id)
),
impersonal AS (
    SELECT feeds, unnest(names) AS kept_name
    FROM ({{feeds/field_names}})
    WHERE target NOT IN ('username', 'phone', 'account_username', 'account_phone')
),
counted AS (
    SELECT seq, count(*) AS all_names, count(kept_name) AS kept_names
    FROM ({{feeds/record_fields}}) LEFT JOIN impersonal ON name = kept_name AND feed LIKE feeds
    GROUP BY seq
),
judged AS (
    SELECT *, ifnull(user_id IN (FROM deleted), false) AS erased
    FROM (
        FROM stored
        UNION ALL BY NAME
        SELECT 'raw' AS target, * FROM ({{feeds/staging_rows}}) LEFT JOIN counted USING (seq)
    )
)
SELECT
    target, user_id, create_time, seq,
    if(erased, NULL, username) AS username,
    if(erased, NULL, phone) AS phone,
    amount, status,
    if(target = 'raw', ifnull(if(erased, kept_names, all_names), 0), NULL)::INTEGER AS fields,
    erased
FROM judged
