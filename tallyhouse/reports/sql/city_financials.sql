-- The mean is cut to tenths of a cent by integer division, which the cast to cents then rounds exactly.
WITH cities AS (
    SELECT
        city AS stored_city,
        count(*) AS user_count,
        ifnull(sum(total_deposits), 0)::DECIMAL(28, 2) AS deposits,
        ifnull(sum(total_withdrawals), 0)::DECIMAL(28, 2) AS withdrawals,
        (sum(balance) * 1000)::HUGEINT // nullif(count(balance), 0) AS balance_mills
    FROM users LEFT JOIN user_financials USING (user_id)
    GROUP BY city
)
SELECT
    row_number() OVER (ORDER BY deposits DESC, stored_city NULLS LAST)::INTEGER AS position,
    ifnull(stored_city, 'Unknown') AS city,
    user_count,
    deposits AS total_deposits,
    withdrawals AS total_withdrawals,
    (ifnull(balance_mills, 0)::DECIMAL(30, 0) * 0.001)::DECIMAL(18, 2) AS avg_balance
FROM cities
QUALIFY position <= 20
