WITH members AS (
    SELECT
        user_id, create_time AS signed_up, date_trunc('month', create_time)::DATE AS cohort_month, reg_channel,
        count(*) OVER (PARTITION BY date_trunc('month', create_time), reg_channel) AS cohort_size
    FROM users
    WHERE create_time IS NOT NULL AND is_test IS DISTINCT FROM 1
),
paid AS (
    SELECT cohort_month, reg_channel, cohort_size, date_diff('month', cohort_month, create_time::DATE) AS month_no, user_id, amount
    FROM members JOIN ledger_entries USING (user_id)
    WHERE feed = 'deposits' AND status = '2' AND create_time >= signed_up
    UNION ALL
    SELECT cohort_month, reg_channel, cohort_size, 0, NULL, 0 FROM members
)
SELECT
    cohort_month, reg_channel, month_no::INTEGER AS month_no, cohort_size,
    count(DISTINCT user_id) AS depositors,
    sum(amount)::DECIMAL(28, 2) AS deposits,
    depositors / cohort_size AS retention,
    (sum(sum(amount)) OVER (PARTITION BY cohort_month, reg_channel ORDER BY month_no))::DECIMAL(28, 2) AS cumulative_deposits
FROM paid
GROUP BY cohort_month, reg_channel, month_no, cohort_size
