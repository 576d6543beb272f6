WITH completed AS (
    SELECT *, create_time::DATE AS date, min(create_time::DATE) OVER (PARTITION BY feed, user_id) AS first_date
    FROM ledger_entries
    WHERE status = '2'
),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM completed),
days AS (
    SELECT
        date,
        ifnull(sum(amount) FILTER (feed = 'deposits'), 0)::DECIMAL(28, 2) AS deposits,
        ifnull(sum(amount) FILTER (feed = 'withdrawals'), 0)::DECIMAL(28, 2) AS withdrawals,
        count(DISTINCT user_id) FILTER (feed = 'deposits') AS depositors,
        count(DISTINCT user_id) FILTER (feed = 'deposits' AND date = first_date) AS first_depositors
    FROM calendar LEFT JOIN completed USING (date)
    GROUP BY date
)
SELECT
    date, deposits, withdrawals,
    (deposits - withdrawals)::DECIMAL(28, 2) AS net,
    (sum(deposits - withdrawals) OVER (ORDER BY date))::DECIMAL(28, 2) AS running_net,
    depositors, first_depositors
FROM days
