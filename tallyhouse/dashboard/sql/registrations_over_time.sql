SELECT row_number() OVER (ORDER BY date)::INTEGER AS position, date, count(*) AS count
FROM (SELECT create_time::DATE AS date FROM users WHERE create_time IS NOT NULL)
GROUP BY date
