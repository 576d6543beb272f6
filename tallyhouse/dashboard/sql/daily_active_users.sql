SELECT row_number() OVER (ORDER BY date DESC)::INTEGER AS position, date, count(*) AS count
FROM (SELECT last_active_time::DATE AS date FROM user_devices WHERE last_active_time IS NOT NULL)
GROUP BY date
QUALIFY position <= 30
