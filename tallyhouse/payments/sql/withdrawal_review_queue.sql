SELECT
    waiting.user_id,
    waiting.create_time,
    waiting.amount,
    waiting.status,
    floor(epoch(TIMESTAMP '2024-02-01' - waiting.create_time) / 3600)::BIGINT AS hours_waiting,
    any_value(user_status) AS user_status,
    max(past.create_time) FILTER (past.feed = 'deposits') AS last_deposit_time,
    arg_max(past.amount, past.create_time) FILTER (past.feed = 'deposits') AS last_deposit_amount,
    ifnull(sum(if(past.feed = 'deposits', past.amount, -past.amount)), 0)::DECIMAL(28, 2) AS net_paid_in
FROM (SELECT * FROM ledger_entries WHERE feed = 'withdrawals' AND ifnull(status, '0') IN ('0', '1')) AS waiting
LEFT JOIN users USING (user_id)
LEFT JOIN (SELECT * FROM ledger_entries WHERE status = '2') AS past
    ON past.user_id = waiting.user_id AND past.create_time <= waiting.create_time
GROUP BY ALL
