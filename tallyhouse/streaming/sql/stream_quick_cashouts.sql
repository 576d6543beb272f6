WITH latest AS ({{streaming/latest_payments}})
SELECT
    user_id, taken.create_time, taken.amount,
    count(*) AS deposit_count,
    sum(paid.amount)::DECIMAL(28, 2) AS deposit_amount,
    max(paid.create_time) AS last_deposit_time
FROM latest AS taken JOIN latest AS paid USING (user_id)
WHERE taken.feed = 'withdrawals' AND paid.feed = 'deposits'
  AND paid.create_time BETWEEN taken.create_time - INTERVAL 30 MINUTES AND taken.create_time
GROUP BY ALL
