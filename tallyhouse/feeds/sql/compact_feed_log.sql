WITH flagged AS (
    SELECT
        seq,
        is_booked AND seq = min(seq) OVER same_row AS is_first,
        is_booked AND seq = max(seq) OVER same_row AS is_last,
        list_contains([
            max(seq) OVER same_user,
            max(seq) FILTER (account_username IS NOT NULL) OVER same_user,
            max(seq) FILTER (account_phone IS NOT NULL) OVER same_user
        ], seq) AS sets_user
    FROM (SELECT *, feed = 'wallet' OR create_time IS NOT NULL AS is_booked FROM ({{feeds/staging_rows}}))
    WHERE user_id IS NOT NULL
    WINDOW same_row AS (PARTITION BY feed, user_id, create_time), same_user AS (PARTITION BY user_id)
)
SELECT DISTINCT seq, feed, package_id, query_day, fetched_at, record, is_first, is_last, sets_user
FROM feed_records JOIN flagged USING (seq)
WHERE is_first OR is_last OR sets_user
