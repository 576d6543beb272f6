SELECT
    row_number() OVER (ORDER BY count(*) DESC, reg_source NULLS LAST)::INTEGER AS position,
    coalesce(reg_source, 'Unknown') AS platform,
    count(*) AS count
FROM users
GROUP BY reg_source
