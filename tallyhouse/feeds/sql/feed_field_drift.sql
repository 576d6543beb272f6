SELECT
    feed,
    name AS field,
    count(*) AS records,
    count(*) FILTER (kind = 'text') AS as_text,
    count(*) FILTER (kind = 'number') AS as_number,
    count(*) FILTER (kind = 'null') AS as_null,
    count(*) FILTER (kind = 'other') AS as_other,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    name IN ('UserId', 'userId', 'user_id', 'username', 'nickName', 'userPhone', 'phone', 'mobile', 'updateTime', 'update_time')
        OR feed <> 'wallet' AND name IN ('amount', 'status', 'channel', 'Withdraw Payment Channels', 'createTime', 'create_time')
        OR feed = 'deposits' AND name IN ('RechargeAmount', 'rechargeAmount', 'state', 'channelName')
        OR feed = 'withdrawals' AND name IN (
            'bankName', 'WithDrawAmount', 'withdrawAmount', '0 Under review, 1 Payment processing, 2 Completed, 3 Rejected, 4 Failed')
        OR feed = 'wallet' AND name IN ('Game Name', 'changeAfter', 'balance') AS known
FROM ({{feeds/record_fields}})
GROUP BY feed, name
