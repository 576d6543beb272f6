WITH records AS (SELECT * FROM ({{feeds/staging_rows}}) WHERE user_id IS NOT NULL),
new_ledger AS (
    SELECT feed, user_id, amount, status
    FROM (SELECT * FROM ledger_entries UNION ALL BY NAME SELECT * FROM records WHERE create_time IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY feed, user_id, create_time ORDER BY seq DESC NULLS LAST) = 1
),
changes AS (
    SELECT
        user_id,
        sum(sign * amount) FILTER (feed = 'deposits') AS deposited,
        sum(sign * amount) FILTER (feed = 'withdrawals') AS withdrawn,
        sum(sign) FILTER (feed = 'deposits') AS recharges
    FROM (
        SELECT *, 1 AS sign FROM new_ledger
        UNION ALL
        SELECT feed, user_id, amount::DECIMAL(28, 2), status, -1 FROM ledger_entries
    )
    WHERE status = '2'
    GROUP BY user_id
),
balances AS (SELECT user_id, max_by(amount, seq) AS last_balance FROM records WHERE feed = 'wallet' GROUP BY user_id)
SELECT
    user_id,
    ifnull(last_balance, balance) AS balance,
    (total_deposits + ifnull(deposited, 0))::DECIMAL(28, 2) AS total_deposits,
    (total_withdrawals + ifnull(withdrawn, 0))::DECIMAL(28, 2) AS total_withdrawals,
    (recharge_count + ifnull(recharges, 0))::BIGINT AS recharge_count,
    ifnull(deposited, 0)::DECIMAL(28, 2) AS deposit_change,
    ifnull(withdrawn, 0)::DECIMAL(28, 2) AS withdrawal_change
FROM user_financials LEFT JOIN changes USING (user_id) LEFT JOIN balances USING (user_id)
