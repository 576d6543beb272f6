SELECT
    reached AS user_id,
    count(*) FILTER (distance = 1) AS direct_invitees,
    count(*) AS downline_size,
    max(distance) AS max_depth,
    ifnull(sum(total_deposits), 0)::DECIMAL(28, 2) AS downline_deposits
FROM ({{network/invitation_paths}}) LEFT JOIN user_financials USING (user_id)
WHERE distance > 0
GROUP BY reached
