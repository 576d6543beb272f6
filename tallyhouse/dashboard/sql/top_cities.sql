SELECT
    row_number() OVER (ORDER BY count(*) DESC, users.city NULLS LAST)::INTEGER AS position,
    coalesce(users.city, 'Unknown') AS city,
    count(*) AS count
FROM users
GROUP BY users.city
QUALIFY position <= 15
