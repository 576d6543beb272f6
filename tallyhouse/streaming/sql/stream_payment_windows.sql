SELECT
    feed,
    time_bucket(INTERVAL 20 MINUTES, create_time) AS window_start,
    count(*) AS payments,
    sum(latest.amount)::DECIMAL(28, 2) AS amount,
    ifnull(sum(latest.amount) FILTER (status = '2'), 0)::DECIMAL(28, 2) AS completed_amount,
    count(*) FILTER (status IN ('3', '4')) AS unsuccessful
FROM ({{streaming/latest_payments}}) AS latest
GROUP BY feed, window_start
