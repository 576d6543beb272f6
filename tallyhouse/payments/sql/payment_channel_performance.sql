SELECT
    feed,
    date_trunc('month', create_time)::DATE AS month,
    channel,
    count(*) AS entries,
    count(*) FILTER (status = '2') AS completed,
    count(*) FILTER (status IN ('3', '4')) AS unsuccessful,
    ifnull(sum(amount) FILTER (status = '2'), 0)::DECIMAL(28, 2) AS completed_amount,
    completed / nullif(completed + unsuccessful, 0) AS success_rate,
    quantile_disc((epoch_us(update_time) - epoch_us(create_time)) // 1000000, 0.5)
        FILTER (status = '2' AND update_time >= create_time) AS median_seconds
FROM ledger_entries
GROUP BY feed, month, channel
