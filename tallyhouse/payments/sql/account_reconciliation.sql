WITH booked AS (
    SELECT
        user_id,
        sum(amount) FILTER (feed = 'deposits' AND status = '2') AS paid_in,
        sum(amount) FILTER (feed = 'withdrawals' AND status = '2') AS paid_out
    FROM ledger_entries
    GROUP BY user_id
)
SELECT
    user_id,
    ifnull(known, false) AS known_user,
    ifnull(paid_in, 0)::DECIMAL(28, 2) AS ledger_deposits,
    ifnull(paid_out, 0)::DECIMAL(28, 2) AS ledger_withdrawals,
    (total_deposits - ledger_deposits)::DECIMAL(28, 2) AS deposit_gap,
    (total_withdrawals - ledger_withdrawals)::DECIMAL(28, 2) AS withdrawal_gap,
    (balance::DECIMAL(28, 2) - wallet_balance)::DECIMAL(28, 2) AS balance_gap,
    CASE deposit_gap = 0 AND withdrawal_gap = 0 AND balance_gap = 0
        WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'incomplete'
    END AS verdict
FROM (SELECT user_id, true AS known FROM users)
FULL JOIN user_financials USING (user_id)
FULL JOIN booked USING (user_id)
FULL JOIN (SELECT user_id, balance AS wallet_balance FROM wallet_details) USING (user_id)
