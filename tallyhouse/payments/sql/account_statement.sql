SELECT
    user_id,
    row_number() OVER account AS line_no,
    feed,
    create_time,
    signed_amount,
    (sum(signed_amount) OVER account)::DECIMAL(28, 2) AS running_net,
    (epoch_us(create_time) - epoch_us(lag(create_time) OVER account)) // 1000000 AS seconds_since_previous
FROM (SELECT *, if(feed = 'deposits', amount, -amount) AS signed_amount FROM ledger_entries WHERE status = '2')
WINDOW account AS (PARTITION BY user_id ORDER BY create_time, feed = 'withdrawals')
