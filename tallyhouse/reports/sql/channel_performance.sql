-- Means are cut to tenths of a cent by integer division, which the cast to cents then rounds exactly.
WITH channels AS (
    SELECT
        reg_channel,
        count(*) AS user_count,
        ifnull(sum(total_deposits), 0)::DECIMAL(28, 2) AS deposits,
        (sum(total_deposits) * 1000)::HUGEINT // nullif(count(total_deposits), 0) AS deposit_mills,
        (sum(balance) * 1000)::HUGEINT // nullif(count(balance), 0) AS balance_mills,
        count(*) FILTER (total_deposits > 0) AS deposited_users
    FROM users LEFT JOIN user_financials USING (user_id)
    GROUP BY reg_channel
)
SELECT
    row_number() OVER (ORDER BY deposits DESC, reg_channel NULLS LAST)::INTEGER AS position,
    ifnull(reg_channel, 'Unknown') AS channel,
    user_count,
    deposits AS total_deposits,
    (ifnull(deposit_mills, 0)::DECIMAL(30, 0) * 0.001)::DECIMAL(18, 2) AS avg_deposit,
    (ifnull(balance_mills, 0)::DECIMAL(30, 0) * 0.001)::DECIMAL(18, 2) AS avg_balance,
    deposited_users
FROM channels
