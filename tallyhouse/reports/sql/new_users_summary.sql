SELECT
    row_number() OVER (ORDER BY date DESC)::INTEGER AS position,
    date,
    count(*) AS new_users,
    count(*) FILTER (lifetime > 0) AS deposited,
    ifnull(sum(lifetime), 0)::DECIMAL(28, 2) AS total_deposits
FROM (SELECT create_time::DATE AS date, total_deposits AS lifetime FROM users LEFT JOIN user_financials USING (user_id))
WHERE date IS NOT NULL
GROUP BY date
QUALIFY position <= 30
