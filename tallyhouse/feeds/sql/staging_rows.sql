-- One typed row per seq, with the user fields as account_username and account_phone.
WITH lookups AS ({{feeds/field_names}}),
tried AS (
    SELECT feeds, target, unnest(names) AS name, generate_subscripts(names, 1) AS turn, len(names) AS turns FROM lookups
),
raw_values AS (
    SELECT seq, target, arg_min(text, turn) AS raw
    FROM ({{feeds/record_fields}}) JOIN tried USING (name)
    WHERE feed LIKE feeds AND (turn = turns OR text <> if(kind = 'number', '0', ''))
    GROUP BY seq, target
),
readings AS (
    SELECT *, if(bare IN ('', 'None', 'nan', 'NaT'), NULL, bare) AS as_text FROM ({{functions/parsed_text}})
)
SELECT
    seq, feed, fetched_at,
    nullif(max(as_id) FILTER (target = 'user_id'), 0) AS user_id,
    left(max(as_text) FILTER (target = 'username'), 100) AS username,
    left(max(as_text) FILTER (target = 'phone'), 20) AS phone,
    ifnull(try_cast(max(as_number) FILTER (target = 'amount') AS DECIMAL(18, 2)), 0) AS amount,
    left(max(as_text) FILTER (target = 'status'), 50) AS status,
    left(max(as_text) FILTER (target = 'channel'), 100) AS channel,
    date_trunc('second', max(as_time) FILTER (target = 'create_time')) AS create_time,
    date_trunc('second', max(as_time) FILTER (target = 'update_time')) AS update_time,
    left(max(as_text) FILTER (target = 'account_username'), 100) AS account_username,
    left(max(as_text) FILTER (target = 'account_phone'), 20) AS account_phone
FROM (SELECT DISTINCT seq, feed, fetched_at FROM feed_records) LEFT JOIN readings USING (seq)
GROUP BY seq, feed, fetched_at
