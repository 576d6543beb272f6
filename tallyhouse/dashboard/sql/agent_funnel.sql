SELECT
    row_number() OVER (ORDER BY agent_status)::INTEGER AS position,
    CASE agent_status
        WHEN 0 THEN 'Not Applied' WHEN 1 THEN 'Pending' WHEN 2 THEN 'Rejected' WHEN 3 THEN 'Approved'
        ELSE 'Unknown'
    END AS status,
    count(*) AS count
FROM user_agents
WHERE agent_status IS NOT NULL
GROUP BY agent_status
