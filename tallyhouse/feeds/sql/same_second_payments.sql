WITH contents AS (
    SELECT feed, user_id, create_time, fetched_at, package_id, query_day, record, amount,
        max(seq) AS last_seq, count(*) AS listings
    FROM (SELECT seq, user_id, create_time, amount FROM ({{feeds/payment_records}}))
    JOIN (SELECT DISTINCT * FROM feed_records) USING (seq)
    GROUP BY ALL
)
SELECT
    feed, user_id, create_time, fetched_at, package_id, query_day,
    count(*) AS payments,
    sum(listings - 1)::BIGINT AS repeats,
    arg_max(amount, last_seq) AS kept_amount,
    (sum(amount) - kept_amount)::DECIMAL(28, 2) AS lost_amount
FROM contents
GROUP BY feed, user_id, create_time, fetched_at, package_id, query_day
HAVING payments + repeats > 1
QUALIFY row_number() OVER (
    PARTITION BY feed, user_id, create_time ORDER BY fetched_at DESC, package_id DESC, query_day DESC
) = 1
