SELECT
    row_number() OVER (ORDER BY member_level NULLS LAST)::INTEGER AS position,
    format('Level {}', ifnull(member_level::VARCHAR, 'Unknown')) AS level,
    count(*) AS count
FROM user_agents
GROUP BY member_level
