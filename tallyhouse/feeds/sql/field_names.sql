-- For the feeds that fit a pattern, the names under which each column is looked up, in order.
SELECT * FROM (
    VALUES
        ('%', 'user_id', ['UserId', 'userId', 'user_id']),
        ('%', 'phone', ['userPhone', 'phone']),
        ('%', 'update_time', ['updateTime', 'update_time']),
        ('%', 'account_username', ['username', 'nickName']),
        ('%', 'account_phone', ['userPhone', 'phone', 'mobile']),
        ('deposits', 'username', ['username', 'nickName']),
        ('deposits', 'amount', ['RechargeAmount', 'amount', 'rechargeAmount']),
        ('deposits', 'status', ['status', 'state']),
        ('deposits', 'channel', ['channelName', 'channel', 'Withdraw Payment Channels']),
        ('deposits', 'create_time', ['createTime', 'create_time']),
        ('withdrawals', 'username', ['username', 'bankName']),
        ('withdrawals', 'amount', ['WithDrawAmount', 'withdrawAmount', 'amount']),
        ('withdrawals', 'status', ['0 Under review, 1 Payment processing, 2 Completed, 3 Rejected, 4 Failed', 'status']),
        ('withdrawals', 'channel', ['Withdraw Payment Channels', 'channel']),
        ('withdrawals', 'create_time', ['createTime', 'create_time']),
        ('wallet', 'username', ['Game Name', 'username']),
        ('wallet', 'amount', ['changeAfter', 'balance'])
) AS lookups (feeds, target, names)
