WITH seen AS (
    SELECT
        user_id,
        arg_max(account_username, seq) AS seen_username,
        arg_max(account_phone, seq) AS seen_phone,
        [last(update_time ORDER BY seq)] AS seen_time
    FROM ({{feeds/staging_rows}})
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT * EXCLUDE (seen_username, seen_phone, seen_time) REPLACE (
    ifnull(seen_username, username) AS username,
    ifnull(seen_phone, phone) AS phone,
    if(is_new IS NULL, 0::SMALLINT, user_status) AS user_status,
    if(is_new IS NULL, 0::SMALLINT, is_test) AS is_test,
    if(seen_time IS NULL, update_time, seen_time[1]) AS update_time,
    is_new IS NULL AS is_new
)
FROM (SELECT *, false AS is_new FROM users) FULL JOIN seen USING (user_id)
