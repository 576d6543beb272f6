SELECT
    row_number() OVER (ORDER BY count(*) DESC, reg_channel NULLS LAST)::INTEGER AS position,
    coalesce(reg_channel, 'Unknown') AS channel,
    count(*) AS count
FROM users
GROUP BY reg_channel
