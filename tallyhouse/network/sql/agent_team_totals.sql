WITH levelled AS (
    SELECT user_id, unnest([agent_level1, agent_level2, agent_level3, agent_level4]) AS agent_id, unnest([1, 2, 3, 4]) AS level
    FROM user_agents
),
memberships AS (SELECT * FROM levelled UNION SELECT user_id, agent_id, 0 FROM levelled)
SELECT
    agent_id, level,
    count(*) AS members,
    count(*) FILTER (money.total_deposits > 0) AS depositors,
    ifnull(sum(money.total_deposits), 0)::DECIMAL(28, 2) AS total_deposits,
    ifnull(sum(money.total_withdrawals), 0)::DECIMAL(28, 2) AS total_withdrawals
FROM memberships LEFT JOIN user_financials AS money USING (user_id)
WHERE agent_id <> 0
GROUP BY agent_id, level
